FROM fact_transactions
SELECT fraud_type,
       coalesce(sum(amount_usd), 0) AS exposure,
       coalesce(sum(amount_usd) FILTER (status = 'Completed'), 0) AS lost,
       coalesce(sum(amount_usd) FILTER (status = 'Failed'), 0) AS stopped,
       coalesce(sum(amount_usd) FILTER (status = 'Reversed'), 0) AS recovered,
       exposure - lost - stopped - recovered AS undecided,
       (100 * lost / nullif(exposure, 0))::{{figure}} AS lost_pct
WHERE is_flagged = 1
GROUP BY fraud_type
