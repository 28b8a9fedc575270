WITH visits AS (
    FROM fact_transactions LEFT JOIN dim_location USING (location_key)
    SELECT customer_key, amount_usd, country,
           if(transaction_date < DATE '2024-05-01', 'early', 'late') AS period,
           if(transaction_hour BETWEEN 1 AND 4, 100, 0) AS night,
           if(transaction_hour BETWEEN 8 AND 18, 100, 0) AS business
    WHERE customer_key IS NOT NULL
)
FROM visits
SELECT customer_key, period,
       count(*) AS total_txn,
       avg(amount_usd)::{{figure}} AS avg_spend,
       stddev_samp(amount_usd)::{{figure}} AS stddev_spend,
       avg(night)::{{figure}} AS off_hours_pct,
       avg(business)::{{figure}} AS business_hours_pct,
       avg(100 - night - business)::{{figure}} AS other_hours_pct,
       count(DISTINCT country) AS country_count
GROUP BY ALL
