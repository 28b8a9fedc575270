-- Each customer's chains of transactions in which no gap, rounded to two places, exceeds 60 minutes.
WITH gaps AS (
    FROM fact_transactions
    SELECT *, (epoch_us(transaction_datetime - lag(transaction_datetime) OVER history) / 6e7)::{{figure}} AS minutes
    WHERE customer_key IS NOT NULL AND transaction_datetime IS NOT NULL
    WINDOW history AS (PARTITION BY customer_key ORDER BY transaction_datetime)
),
numbered AS (
    FROM gaps
    SELECT *, count(*) FILTER (minutes > 60) OVER (PARTITION BY customer_key ORDER BY transaction_datetime) AS run
)
FROM numbered
SELECT customer_key,
       min(transaction_datetime) AS burst_start,
       max(transaction_datetime) AS burst_end,
       count(*) AS transactions,
       count(*) FILTER (is_flagged = 1) AS flagged_transactions,
       count(DISTINCT merchant_key) AS merchants,
       sum(amount_usd) AS total_volume
GROUP BY customer_key, run
