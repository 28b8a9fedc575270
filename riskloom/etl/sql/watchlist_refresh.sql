-- Two full rebuilds; the second sees the corrected rows under the name of the fact table.
WITH corrected AS {{transactions_upsert}},
earlier AS {{customer_scores}},
later AS (WITH fact_transactions AS (FROM corrected) FROM {{customer_scores}})
FROM earlier FULL JOIN later USING (customer_key)
SELECT customer_key,
       earlier.total_risk_score AS score_before, earlier.risk_tier AS tier_before,
       later.total_risk_score AS score_after, later.risk_tier AS tier_after,
       CASE WHEN score_before IS NULL THEN 'new'
            WHEN score_after IS NULL THEN 'gone'
            WHEN score_after > score_before THEN 'up'
            WHEN score_after < score_before THEN 'down'
            ELSE 'same' END AS movement
