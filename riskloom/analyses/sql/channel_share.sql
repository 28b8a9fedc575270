FROM fact_transactions
SELECT channel,
       count(*) AS total_transactions,
       count(DISTINCT customer_key) AS distinct_customers,
       sum(amount_usd) AS total_volume,
       avg(amount_usd)::{{figure}} AS avg_transaction_amount,
       (100 * total_transactions / (SELECT count(*) FROM fact_transactions))::{{figure}} AS transaction_pct,
       (100 * total_volume / (SELECT nullif(sum(amount_usd), 0) FROM fact_transactions))::{{figure}} AS volume_pct
GROUP BY channel
