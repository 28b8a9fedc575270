FROM fact_transactions
SELECT if(transaction_hour BETWEEN 1 AND 4, 'Off_Hours [1AM-4AM]',
          if(transaction_hour BETWEEN 8 AND 18, 'Business_Hours [8AM-6PM]', 'Other Hours')) AS time_window,
       count(*) AS total_transactions,
       count(DISTINCT customer_key) AS distinct_customers,
       sum(amount_usd) AS total_volume,
       avg(amount_usd)::{{figure}} AS avg_volume,
       (100 * total_transactions / (SELECT count(*) FROM fact_transactions))::{{figure}} AS transactions_pct
GROUP BY time_window
