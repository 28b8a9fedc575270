WITH statuses AS (
    FROM dim_customer LEFT JOIN fact_transactions USING (customer_key)
    SELECT kyc_status,
           count(*) AS total_transactions,
           sum(amount_usd) AS total_volume,
           avg(amount_usd)::{{figure}} AS avg_transaction_amount,
           count(DISTINCT customer_key) AS customers
    GROUP BY ALL
)
FROM statuses
SELECT * EXCLUDE (customers),
       (100 * total_transactions / sum(total_transactions) OVER ())::{{figure}} AS transaction_pct,
       (100 * total_volume / nullif(sum(total_volume) OVER (), 0))::{{figure}} AS volume_pct,
       (100 * customers / nullif(sum(customers) OVER (), 0))::{{figure}} AS customer_pct
