WITH months AS (
    FROM (FROM fact_transactions WHERE is_flagged = 1) LEFT JOIN dim_date USING (date_key)
    SELECT year_number, month_number, month_name, quarter_name,
           count(*) AS flagged_transactions,
           count(DISTINCT customer_key) AS customers_affected,
           sum(amount_usd) AS monthly_exposure
    GROUP BY ALL
)
FROM months
SELECT * EXCLUDE (year_number, month_number),
       lag(monthly_exposure) OVER calendar AS prevs_month_exposure,
       monthly_exposure - prevs_month_exposure AS mom_exposure_change,
       (100 * mom_exposure_change / nullif(prevs_month_exposure, 0))::{{figure}} AS mom_change_pct
WINDOW calendar AS (ORDER BY year_number, month_number, month_name, quarter_name)
