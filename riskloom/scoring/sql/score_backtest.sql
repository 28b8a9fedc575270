WITH labelled AS (
    FROM {{customer_scores}} JOIN dim_customer USING (customer_key)
    SELECT customer_key, total_risk_score AS score, max(is_fraud_target) AS label
    WHERE is_fraud_target IN (0, 1)
    GROUP BY ALL
),
thresholds AS (
    FROM (SELECT DISTINCT score AS threshold FROM labelled)
    SELECT threshold,
           (SELECT count(*) FROM labelled WHERE score >= threshold) AS alerted,
           (SELECT count(*) FROM labelled WHERE score >= threshold AND label = 1) AS true_positives,
           (SELECT count(*) FROM labelled WHERE score >= threshold AND label = 0) AS false_positives,
           (SELECT count(*) FROM labelled WHERE score < threshold AND label = 1) AS missed
)
FROM thresholds
SELECT *,
       (100 * true_positives / alerted)::{{figure}} AS precision_pct,
       (100 * true_positives / nullif(true_positives + missed, 0))::{{figure}} AS recall_pct
