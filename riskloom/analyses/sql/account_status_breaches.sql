FROM fact_transactions
JOIN (SELECT DISTINCT account_key, lower(trim(account_status, ' ')) AS account_status FROM dim_account)
    USING (account_key)
SELECT account_status, channel,
       count(DISTINCT account_key) AS accounts,
       count(*) AS attempts,
       count(*) FILTER (status = 'Completed') AS completed,
       (100 * completed / count(*))::{{figure}} AS completed_pct,
       coalesce(sum(amount_usd) FILTER (status = 'Completed'), 0) AS completed_volume,
       coalesce(sum(amount_usd) FILTER (status = 'Completed' AND is_flagged = 1), 0) AS completed_flagged_volume
WHERE account_status IN ('closed', 'frozen', 'dormant')
GROUP BY account_status, channel
