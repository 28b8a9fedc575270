FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM fact_transactions WHERE transaction_datetime IS NOT NULL)
SELECT time_bucket(INTERVAL 15 MINUTES, transaction_datetime) - to_minutes(minutes_back) AS window_start,
       channel,
       count(*) AS total_transactions,
       count(*) FILTER (is_flagged = 1) AS flagged_transactions,
       (100 * flagged_transactions / total_transactions)::{{figure}} AS flagged_pct,
       coalesce(sum(amount_usd), 0) AS total_volume,
       coalesce(sum(amount_usd) FILTER (is_flagged = 1), 0) AS flagged_volume
GROUP BY window_start, channel
