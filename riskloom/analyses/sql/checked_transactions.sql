-- Every transaction with its z-score and its shell and high-risk marks.
FROM fact_transactions
SELECT *,
       (avg(amount_usd) OVER ())::{{figure}} AS avg_amount,
       (stddev_samp(amount_usd) OVER ())::{{figure}} AS std_dev_amount,
       ((amount_usd - avg_amount) / nullif(std_dev_amount, 0))::{{figure}} AS z_score,
       (merchant_key IN (SELECT merchant_key FROM dim_merchant WHERE is_shell_merchant = 1)) IS TRUE AS is_shell,
       (location_key IN (SELECT location_key FROM dim_location WHERE is_high_risk_country = 1)) IS TRUE AS is_high_risk
