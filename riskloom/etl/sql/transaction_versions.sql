WITH updates AS (FROM transaction_updates SELECT DISTINCT * WHERE transaction_key IS NOT NULL),
ended AS (
    FROM updates AS own
    SELECT *, (
        FROM updates AS newer
        SELECT min(newer.received_at)
        WHERE newer.transaction_key = own.transaction_key AND newer.update_id > own.update_id
    ) AS valid_to
)
FROM fact_transactions AS loaded
SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from,
       (FROM updates SELECT min(received_at) WHERE transaction_key = loaded.transaction_key) AS valid_to
UNION ALL
FROM ended
SELECT * EXCLUDE (update_id, received_at, is_deleted, valid_to), update_id, received_at, valid_to
WHERE is_deleted IS DISTINCT FROM 1 AND (valid_to IS NULL OR valid_to > received_at)
