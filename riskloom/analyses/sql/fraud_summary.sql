FROM fact_transactions
SELECT count(*) AS total_transaction,
       sum(is_flagged)::BIGINT AS flagged_txns,
       (100 * flagged_txns / total_transaction)::{{figure}} AS flagged_pct,
       sum(amount_usd) AS total_volume,
       sum(amount_usd) FILTER (is_flagged = 1) AS flagged_volume,
       (100 * flagged_volume / nullif(total_volume, 0))::{{figure}} AS flagged_volume_pct,
       (avg(amount_usd) FILTER (is_flagged = 1))::{{figure}} AS flagged_amount_avg
