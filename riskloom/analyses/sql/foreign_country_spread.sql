FROM {{high_risk_foreign}}
SELECT customer_key,
       count(DISTINCT transaction_country) AS country_count,
       min(first_foreign_txn) AS first_foreign_txn,
       max(last_foreign_txn) AS last_foreign_txn
GROUP BY ALL
