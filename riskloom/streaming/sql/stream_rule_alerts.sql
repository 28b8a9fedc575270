WITH broken AS (
    SELECT 'shell_merchant' AS rule, * FROM fact_transactions
    WHERE merchant_key IN (SELECT merchant_key FROM dim_merchant WHERE is_shell_merchant = 1)
    UNION ALL
    SELECT 'high_risk_country', * FROM fact_transactions
    WHERE location_key IN (SELECT location_key FROM dim_location WHERE is_high_risk_country = 1)
    UNION ALL
    SELECT 'closed_account', * FROM fact_transactions
    WHERE account_key IN (SELECT account_key FROM dim_account WHERE lower(trim(account_status, ' ')) = 'closed')
)
SELECT DISTINCT rule, transaction_id, account_key, transaction_datetime, amount_usd FROM broken
