WITH months AS (
    FROM fact_transactions LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_location USING (location_key)
    SELECT country, month_number, month_name,
           count(*) AS total_transactions,
           avg(amount_usd)::{{figure}} AS avg_volume,
           sum(amount_usd) AS total_volume
    GROUP BY ALL
)
FROM months
SELECT *,
       lag(total_volume) OVER calendar AS prevs_month_volume,
       total_volume - prevs_month_volume AS mom_volume_change,
       (100 * mom_volume_change / nullif(prevs_month_volume, 0))::{{figure}} AS mom_volume_pt_change
WINDOW calendar AS (PARTITION BY country ORDER BY month_number, month_name)
