WITH checks AS (
    FROM {{checked_transactions}}
    SELECT (transaction_hour BETWEEN 1 AND 4) IS TRUE AS is_night,
           is_shell,
           is_high_risk,
           (z_score > 3) IS TRUE AS is_outlier,
           customer_key IS NOT NULL AND count(transaction_datetime) OVER past_hour > 1 AS is_rapid,
           is_flagged,
           amount_usd
    WINDOW past_hour AS (PARTITION BY customer_key ORDER BY transaction_datetime RANGE INTERVAL 60 MINUTES PRECEDING)
)
FROM checks
SELECT is_night, is_shell, is_high_risk, is_outlier, is_rapid,
       count(*) AS total_transactions,
       count(*) FILTER (is_flagged = 1) AS flagged_transactions,
       (100 * flagged_transactions / total_transactions)::{{figure}} AS flagged_pct,
       coalesce(sum(amount_usd) FILTER (is_flagged = 1), 0) AS flagged_volume
GROUP BY is_night, is_shell, is_high_risk, is_outlier, is_rapid
