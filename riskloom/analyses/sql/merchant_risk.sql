WITH merchants AS (
    FROM fact_transactions AS fact LEFT JOIN dim_merchant AS merchant ON merchant.merchant_key = fact.merchant_key
    SELECT merchant.*,
           count(*) AS total_transactions,
           count(DISTINCT customer_key) AS unique_customer,
           sum(is_flagged)::BIGINT AS flagged_count,
           sum(amount_usd) AS total_volume,
           avg(amount_usd)::{{figure}} AS avg_volume,
           sum(is_off_hours)::BIGINT AS at_night
    GROUP BY ALL
)
FROM merchants
SELECT * EXCLUDE (at_night) REPLACE (if(is_shell_merchant = 1, 'Yes', 'No') AS is_shell_merchant),
       (100 * (flagged_count // total_transactions))::{{figure}} AS flagged_rate_pct,
       rank() OVER (ORDER BY flagged_count DESC NULLS FIRST) AS risk_rank,
       at_night AS off_hour_count,
       (100 * at_night // total_transactions)::{{figure}} AS off_hours_pct
