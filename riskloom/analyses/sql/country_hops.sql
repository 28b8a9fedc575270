FROM {{located_transactions}}
SELECT customer_key,
       lag(transaction_key) OVER history AS from_transaction_key,
       transaction_key AS to_transaction_key,
       transaction_datetime,
       lag(country) OVER history AS from_country,
       country AS to_country,
       (epoch_us(transaction_datetime - lag(transaction_datetime) OVER history) / 6e7)::{{figure}} AS gap_minutes
WHERE customer_key IS NOT NULL AND transaction_datetime IS NOT NULL AND country IS NOT NULL
WINDOW history AS (PARTITION BY customer_key ORDER BY transaction_datetime, transaction_key, country)
QUALIFY from_country != to_country AND gap_minutes <= 60
