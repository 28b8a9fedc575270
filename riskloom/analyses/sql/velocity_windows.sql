FROM fact_transactions
SELECT DISTINCT ON (customer_key)
       customer_key,
       transaction_datetime AS window_start,
       max(transaction_datetime) OVER next_hour AS last_transaction_at,
       count(*) OVER next_hour AS transactions,
       count(*) FILTER (is_flagged = 1) OVER next_hour AS flagged_transactions,
       sum(amount_usd) OVER next_hour AS total_volume
WHERE customer_key IS NOT NULL AND transaction_datetime IS NOT NULL
WINDOW next_hour AS (
    PARTITION BY customer_key ORDER BY transaction_datetime RANGE BETWEEN CURRENT ROW AND INTERVAL 60 MINUTES FOLLOWING
)
QUALIFY transactions >= 5
ORDER BY customer_key, transactions DESC, window_start
