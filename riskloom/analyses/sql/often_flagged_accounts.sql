-- Each customer and account, as transactions name them, with at least ten flagged transactions.
WITH totals AS (
    FROM fact_transactions
    SELECT customer_key, account_key,
           count(*) AS total_transactions,
           sum(is_flagged)::BIGINT AS flagged_transactions,
           (100 * flagged_transactions / count(*))::{{figure}} AS flagged_rate_pct,
           coalesce(sum(amount_usd) FILTER (is_flagged = 1), 0) AS flagged_amount,
           max(transaction_date) AS last_transaction_date
    GROUP BY ALL
)
FROM totals SELECT *, {{recommended_action}} AS recommended_actions WHERE flagged_transactions >= 10
