FROM fact_transactions
SELECT transaction_key, transaction_id, customer_key, transaction_datetime, amount_usd,
       count(*) OVER history AS history_transactions,
       (avg(amount_usd) OVER history)::{{figure}} AS avg_amount,
       (stddev_samp(amount_usd) OVER history)::{{figure}} AS std_dev_amount,
       ((amount_usd - avg_amount) / nullif(std_dev_amount, 0))::{{figure}} AS z_score
WHERE customer_key IS NOT NULL AND transaction_datetime IS NOT NULL AND amount_usd IS NOT NULL
WINDOW history AS (
    PARTITION BY customer_key ORDER BY epoch_us(transaction_datetime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_transactions >= 10 AND z_score > 3
