WITH pairs AS (
    FROM fact_transactions
    SELECT customer_key,
           (epoch_us(transaction_datetime - lag(transaction_datetime) OVER history) / 6e7)::{{figure}} AS minutes,
           amount_usd + lag(amount_usd) OVER history AS pair_amount
    WHERE transaction_datetime IS NOT NULL
    WINDOW history AS (PARTITION BY customer_key ORDER BY transaction_datetime, transaction_key, amount_usd)
    QUALIFY minutes <= 60
),
customers AS (
    FROM pairs
    SELECT customer_key,
           count(*) AS total_transactions,
           min(minutes) AS min_transaction_gap,
           avg(minutes)::{{figure}} AS avg_transaction_gap,
           avg(pair_amount)::{{figure}} AS avg_amount_usd
    GROUP BY ALL
)
FROM customers LEFT JOIN dim_customer USING (customer_key)
SELECT customer_key, full_name, country, kyc_status, customers.* EXCLUDE (customer_key)
WHERE total_transactions >= 5
ORDER BY total_transactions DESC, customer_key, full_name, country, kyc_status
LIMIT 50
