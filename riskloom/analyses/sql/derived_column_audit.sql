WITH verdicts AS (
    FROM fact_transactions AS fact
    SELECT transaction_hour = hour(transaction_datetime) AS "hour",
           transaction_date = transaction_datetime::DATE AS "date",
           is_off_hours = (transaction_hour BETWEEN 1 AND 4)::INTEGER AS off_hours,
           (fraud_type IS NOT NULL) = (is_flagged = 1) AS fraud_type,
           (SELECT bool_or(full_date = transaction_date) FROM dim_date WHERE date_key = fact.date_key) AS date_key,
           (SELECT bool_or(customer_key = fact.customer_key) FROM dim_account WHERE account_key = fact.account_key)
               AS account_owner,
           (SELECT bool_or(open_date <= transaction_date) FROM dim_account WHERE account_key = fact.account_key)
               AS account_open
)
FROM (SELECT unnest(['hour', 'date', 'off_hours', 'fraud_type', 'date_key', 'account_owner', 'account_open']) AS rule)
LEFT JOIN (UNPIVOT verdicts ON COLUMNS(*) INTO NAME rule VALUE passes) USING (rule)
SELECT rule, count(passes) AS rows_checked, count(*) FILTER (NOT passes) AS rows_failed
GROUP BY rule
