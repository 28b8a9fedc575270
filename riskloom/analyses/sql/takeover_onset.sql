WITH spending AS (
    FROM fact_transactions
    SELECT customer_key, transaction_date, (amount_usd * 100)::HUGEINT AS cents
    WHERE transaction_date IS NOT NULL AND amount_usd IS NOT NULL
),
splits AS (
    FROM (SELECT DISTINCT customer_key, transaction_date AS onset_date FROM spending) JOIN spending USING (customer_key)
    SELECT customer_key, onset_date,
           count(*) FILTER (transaction_date < onset_date) AS early_txn,
           count(*) FILTER (transaction_date >= onset_date) AS late_txn,
           sum(cents) FILTER (transaction_date < onset_date) AS early_cents,
           sum(cents) FILTER (transaction_date >= onset_date) AS late_cents,
           late_cents * early_txn - early_cents * late_txn AS rise
    GROUP BY customer_key, onset_date
),
onsets AS (
    FROM splits
    SELECT DISTINCT ON (customer_key) *
    WHERE early_txn >= 3 AND late_txn >= 3 AND rise > 0
    ORDER BY customer_key, 1000000 * rise * rise // (early_txn * late_txn) DESC, onset_date
)
FROM onsets
SELECT customer_key, onset_date, early_txn, late_txn,
       (early_cents / early_txn / 100)::{{figure}} AS early_avg_spend,
       (late_cents / late_txn / 100)::{{figure}} AS late_avg_spend
WHERE early_cents > 0 AND late_cents * early_txn >= 3 * early_cents * late_txn
