FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS transaction_month FROM {{located_transactions}})
SELECT grouping(transaction_month, channel, country, fraud_type)::INTEGER AS rolled_up,
       transaction_month, channel, country, fraud_type,
       count(*) AS flagged_transactions,
       count(DISTINCT customer_key) AS customers_affected,
       sum(amount_usd) AS exposure
WHERE is_flagged = 1
GROUP BY CUBE (transaction_month, channel, country, fraud_type)
HAVING count(*) > 0
