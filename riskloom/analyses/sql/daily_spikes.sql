WITH days AS (
    FROM fact_transactions LEFT JOIN dim_date USING (date_key)
    SELECT transaction_date, day_of_week, is_weekend, count(*) AS total_transactions, sum(amount_usd) AS daily_volume
    GROUP BY ALL
)
FROM days
SELECT *,
       (avg(daily_volume) OVER week)::{{figure}} AS rolling_7days_avg,
       (daily_volume / nullif(avg(daily_volume) OVER week, 0))::{{figure}} AS spike_ratio,
       if(spike_ratio >= 2, 'Spike Detected', if(spike_ratio >= 1.5, 'Elevated', 'Normal')) AS spike_flag
WINDOW week AS (ORDER BY transaction_date, day_of_week, is_weekend ROWS 6 PRECEDING)
