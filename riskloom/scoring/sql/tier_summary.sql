FROM {{customer_watchlist}}
SELECT risk_tier,
       count(*) AS customer_count,
       (100 * customer_count / sum(customer_count) OVER ())::{{figure}} AS customer_pct,
       avg(total_risk_score)::{{figure}} AS avg_risk_score,
       min(total_risk_score) AS min_risk_score,
       max(total_risk_score) AS max_risk_score
GROUP BY risk_tier
