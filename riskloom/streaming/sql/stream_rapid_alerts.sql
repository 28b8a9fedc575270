FROM {{rapid_runs}}
SELECT customer_key,
       sum(transactions - 1)::BIGINT AS rapid_pairs,
       count(*) AS rapid_runs,
       max(transactions) AS longest_run,
       min(burst_start) AS first_rapid_at,
       max(burst_end) AS last_rapid_at
WHERE transactions >= 2
GROUP BY customer_key
HAVING rapid_pairs >= 5
