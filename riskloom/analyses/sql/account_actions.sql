WITH totals AS (
    FROM fact_transactions AS fact LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_account USING (account_key)
    SELECT fact.customer_key, account_key,
           account_id, full_name, country, kyc_status, account_type, account_status, current_balance,
           count(*) AS total_transactions,
           sum(is_flagged)::BIGINT AS flagged_transactions,
           (100 * flagged_transactions / count(*))::{{figure}} AS flagged_rate_pct,
           sum(if(is_flagged = 1, amount_usd, 0)) AS flagged_amount,
           max(transaction_date) AS last_transaction_date
    GROUP BY ALL
)
FROM totals
SELECT * EXCLUDE (customer_key, account_key), {{recommended_action}} AS recommended_actions
WHERE flagged_transactions >= 10
