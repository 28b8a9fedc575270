WITH newest AS (
    FROM transaction_updates
    SELECT DISTINCT ON (transaction_key) *
    WHERE transaction_key IS NOT NULL
    ORDER BY transaction_key, update_id DESC
)
FROM fact_transactions ANTI JOIN newest USING (transaction_key)
UNION ALL
FROM newest SELECT * EXCLUDE (update_id, received_at, is_deleted) WHERE is_deleted IS DISTINCT FROM 1
