FROM (SELECT *, false AS restated FROM fact_transactions UNION ALL SELECT *, true FROM {{transactions_upsert}})
SELECT strftime(transaction_date, '%Y-%m') AS transaction_month,
       count(*) FILTER (NOT restated) AS flagged_before,
       count(*) FILTER (restated) AS flagged_after,
       coalesce(sum(amount_usd) FILTER (NOT restated), 0) AS exposure_before,
       coalesce(sum(amount_usd) FILTER (restated), 0) AS exposure_after,
       exposure_after - exposure_before AS exposure_change
WHERE is_flagged = 1
GROUP BY transaction_month
