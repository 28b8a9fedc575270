FROM fact_transactions JOIN dim_location AS place USING (location_key) JOIN dim_customer AS home USING (customer_key)
SELECT customer_key, full_name,
       home.country AS registered_country, place.country AS transaction_country, is_high_risk_country,
       count(*) AS foreign_transaction_count,
       sum(amount_usd) AS foreign_volume_usd,
       avg(amount_usd)::{{figure}} AS avg_foreign_txn_value,
       count(*) FILTER (transaction_hour BETWEEN 1 AND 4) AS off_hours_txn_count,
       (100 * off_hours_txn_count / count(*))::{{figure}} AS off_hours_pct,
       min(transaction_date) AS first_foreign_txn,
       max(transaction_date) AS last_foreign_txn
WHERE is_high_risk_country = 1 AND registered_country != transaction_country
GROUP BY ALL
HAVING foreign_transaction_count >= 3
