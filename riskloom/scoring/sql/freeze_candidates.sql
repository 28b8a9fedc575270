FROM {{customer_scores}} LEFT JOIN (FROM dim_account WHERE account_key IS NOT NULL) USING (customer_key)
SELECT DISTINCT customer_key, account_key, total_risk_score, risk_tier
WHERE total_risk_score >= 50
