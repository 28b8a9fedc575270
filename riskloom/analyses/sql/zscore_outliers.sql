WITH outliers AS (
    FROM {{checked_transactions}} AS checked
    LEFT JOIN dim_location AS place USING (location_key)
    LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_merchant USING (merchant_key)
    SELECT transaction_id, customer_key, full_name, transaction_datetime, transaction_type, channel, amount_usd,
           avg_amount, std_dev_amount, z_score,
           merchant_name, merchant_category, is_shell_merchant, place.country, is_high_risk_country
    WHERE z_score > 3
)
FROM outliers ORDER BY z_score DESC, COLUMNS(*) LIMIT 100
