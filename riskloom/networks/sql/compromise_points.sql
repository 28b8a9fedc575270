WITH timed AS (FROM fact_transactions WHERE customer_key IS NOT NULL AND transaction_datetime IS NOT NULL),
onsets AS (
    FROM timed
    SELECT customer_key, fraud_type, min(transaction_datetime) AS onset
    WHERE is_flagged = 1 AND fraud_type IS NOT NULL
    GROUP BY ALL
),
visits AS (
    FROM timed
    SELECT customer_key, merchant_key, transaction_datetime,
           count(DISTINCT customer_key) OVER (PARTITION BY merchant_key) AS visitors
    WHERE merchant_key IS NOT NULL AND is_flagged IS DISTINCT FROM 1
)
FROM visits JOIN onsets USING (customer_key)
SELECT fraud_type, merchant_key,
       count(DISTINCT customer_key) AS victims,
       visitors,
       (100 * victims / visitors)::{{figure}} AS victim_pct
WHERE transaction_datetime < onset AND transaction_datetime >= onset - INTERVAL 720 HOURS
GROUP BY fraud_type, merchant_key, visitors
HAVING victims >= 2
