WITH tiers AS (
    SELECT customer_key AS holder, arg_max(risk_tier, total_risk_score) AS risk_tier
    FROM {{customer_watchlist}}
    GROUP BY customer_key
)
FROM fact_transactions JOIN tiers ON holder IS NOT DISTINCT FROM customer_key
SELECT risk_tier,
       count(DISTINCT [customer_key]) AS customer_count,
       sum(amount_usd) AS total_volume,
       (100 * total_volume / (SELECT nullif(sum(amount_usd), 0) FROM fact_transactions))::{{figure}} AS portfolio_pct
GROUP BY risk_tier
