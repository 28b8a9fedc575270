FROM {{checked_transactions}}
SELECT transaction_type, is_shell, is_high_risk,
       count(*) AS outliers,
       (100 * outliers / sum(outliers) OVER ())::{{figure}} AS outlier_pct,
       sum(amount_usd) AS total_volume,
       min(z_score) AS min_z_score,
       max(z_score) AS max_z_score
WHERE z_score > 3
GROUP BY transaction_type, is_shell, is_high_risk
