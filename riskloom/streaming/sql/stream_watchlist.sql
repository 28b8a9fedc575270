FROM {{customer_scores}}
SELECT customer_key, off_hours_pct, spend_multiplier, shell_rate_pct, high_risk_country_rate_pct,
       total_risk_score, risk_tier
