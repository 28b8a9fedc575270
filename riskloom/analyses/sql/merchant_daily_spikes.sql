WITH days AS (
    FROM fact_transactions
    SELECT merchant_key, transaction_date, count(*) AS total_transactions, sum(amount_usd) AS daily_volume
    WHERE merchant_key IS NOT NULL AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY ALL
)
FROM days
SELECT *,
       (avg(daily_volume) OVER week)::{{figure}} AS rolling_7days_avg,
       (daily_volume / nullif(avg(daily_volume) OVER week, 0))::{{figure}} AS spike_ratio,
       if(spike_ratio >= 2, 'Spike Detected', 'Elevated') AS spike_flag
WINDOW week AS (PARTITION BY merchant_key ORDER BY transaction_date ROWS 6 PRECEDING)
QUALIFY sum(daily_volume) OVER week > 0 AND spike_ratio >= 1.5
