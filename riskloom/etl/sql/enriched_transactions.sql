FROM fact_transactions
LEFT JOIN (SELECT DISTINCT ON (customer_key) customer_key, customer_segment, kyc_status, country AS home_country
           FROM dim_customer ORDER BY 1, 2, 3, 4) USING (customer_key)
LEFT JOIN (SELECT DISTINCT ON (account_key) account_key, account_type, account_status
           FROM dim_account ORDER BY 1, 2, 3) USING (account_key)
LEFT JOIN (SELECT DISTINCT ON (merchant_key) merchant_key, merchant_category, is_shell_merchant, risk_rating
           FROM dim_merchant ORDER BY 1, 2, 3, 4) USING (merchant_key)
LEFT JOIN (SELECT DISTINCT ON (location_key) location_key, country AS transaction_country, is_high_risk_country
           FROM dim_location ORDER BY 1, 2, 3) USING (location_key)
LEFT JOIN (SELECT DISTINCT ON (date_key) date_key, day_of_week, is_weekend
           FROM dim_date ORDER BY 1, 2, 3) USING (date_key)
SELECT transaction_key, transaction_id, customer_key, account_key, merchant_key, transaction_datetime,
       channel, amount_usd, is_flagged, fraud_type,
       strftime(transaction_date, '%Y-%m') AS transaction_month,
       customer_segment, kyc_status, home_country, account_type, account_status,
       merchant_category, is_shell_merchant, risk_rating, transaction_country, is_high_risk_country,
       day_of_week, is_weekend
