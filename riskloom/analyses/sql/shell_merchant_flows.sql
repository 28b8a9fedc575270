WITH flows AS (
    FROM fact_transactions
    JOIN (FROM dim_merchant WHERE is_shell_merchant = 1) AS shell USING (merchant_key)
    LEFT JOIN dim_location AS place USING (location_key)
    SELECT merchant_name, merchant_category, shell.country AS merchant_country,
           place.country AS transaction_country, is_high_risk_country, channel,
           count(*) AS total_transactions,
           count(DISTINCT customer_key) AS unique_customer,
           sum(amount_usd) AS total_volume,
           avg(amount_usd)::{{figure}} AS avg_volume
    GROUP BY ALL
)
FROM flows SELECT * REPLACE (if(is_high_risk_country = 1, 'Yes', 'No') AS is_high_risk_country)
