(
    FROM fact_transactions
    SELECT DISTINCT ON (transaction_id) *, count(*) OVER (PARTITION BY transaction_id) AS copies
    WHERE transaction_id IS NOT NULL
    ORDER BY transaction_id, transaction_key DESC NULLS LAST, COLUMNS(*)
)
UNION ALL
FROM fact_transactions SELECT *, 1 WHERE transaction_id IS NULL
