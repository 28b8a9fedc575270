-- Each non-null customer's highest-scoring row of the watchlist.
FROM {{customer_watchlist}}
SELECT DISTINCT ON (customer_key) *
WHERE customer_key IS NOT NULL
ORDER BY customer_key, total_risk_score DESC
