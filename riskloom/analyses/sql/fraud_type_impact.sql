WITH flagged AS (FROM fact_transactions WHERE is_flagged = 1)
FROM flagged
SELECT fraud_type,
       count(*) AS flagged_transactions,
       count(DISTINCT customer_key) AS customers_affected,
       sum(amount_usd) AS total_volume_flagged,
       avg(amount_usd)::{{figure}} AS avg_volume_flagged,
       (100 * total_volume_flagged / (SELECT nullif(sum(amount_usd), 0) FROM flagged))::{{figure}}
           AS pct_of_volume_flagged
GROUP BY fraud_type
