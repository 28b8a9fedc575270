FROM fact_transactions
SELECT channel,
       count(DISTINCT customer_key) AS unique_customer,
       count(*) AS total_transactions,
       sum(is_flagged)::BIGINT AS total_flagged,
       (100 * total_flagged / total_transactions)::{{figure}} AS flagged_pct,
       sum(amount_usd) AS total_volume,
       sum(if(is_flagged = 1, amount_usd, 0)) AS flagged_volume,
       (100 * flagged_volume / nullif(total_volume, 0))::{{figure}} AS flagged_volume_pct,
       avg(amount_usd)::{{figure}} AS avg_volume,
       sum(is_off_hours)::BIGINT AS off_hour_count
GROUP BY channel
