WITH fully_flagged_shells AS (
    FROM {{checked_transactions}}
    SELECT merchant_key
    WHERE is_shell
    GROUP BY merchant_key
    HAVING count(*) FILTER (is_flagged = 1) = count(*)
)
FROM {{fraud_summary}}
SELECT total_transaction AS total_transactions,
       flagged_txns AS flagged_transactions,
       total_volume,
       flagged_volume AS fraud_volume,
       flagged_volume_pct AS exposed_pct,
       flagged_pct AS fraud_rate_pct,
       (SELECT count(*) FROM {{accounts_to_freeze}}) AS freeze_accounts,
       (SELECT count(*) FROM fully_flagged_shells) AS fully_flagged_shell_merchants,
       (SELECT count(*) FROM {{high_risk_country_share}}) AS fully_flagged_countries
