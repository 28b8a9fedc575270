-- The accounts that the dashboard counts.
FROM fact_transactions
SELECT account_key
GROUP BY account_key
HAVING 100 * sum(is_flagged) >= 70 * count(*) AND sum(amount_usd) FILTER (is_flagged = 1) >= 50000
