WITH months AS (
    FROM fact_transactions LEFT JOIN dim_date USING (date_key)
    SELECT year_number, month_number, month_name, quarter_name,
           count(*) AS total_transactions,
           count(DISTINCT customer_key) AS distinct_customers,
           sum(amount_usd) AS total_volume,
           avg(amount_usd)::{{figure}} AS avg_transaction_amount
    GROUP BY ALL
)
FROM months
SELECT *,
       lag(total_volume) OVER calendar AS prevs_month_volume,
       total_volume - prevs_month_volume AS mom_volume_change,
       (100 * mom_volume_change / nullif(prevs_month_volume, 0))::{{figure}} AS mom_change_pct
WINDOW calendar AS (ORDER BY year_number, month_number, month_name, quarter_name)
