FROM fact_transactions
SELECT count(*) AS total_transaction,
       count(DISTINCT transaction_id) AS total_distinct_transaction,
       count(DISTINCT customer_key) AS total_customer,
       count(DISTINCT account_key) AS total_account,
       sum(amount_usd) AS total_amount,
       (total_amount / count(amount_usd))::{{figure}} AS avg_transaction_amount,
       min(amount_usd) AS min_transaction_amount,
       max(amount_usd) AS max_transaction_amount,
       stddev_samp(amount_usd)::{{figure}} AS stv_dev_amount
