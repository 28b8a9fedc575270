WITH ranked AS (
    FROM fact_transactions
    SELECT amount_usd,
           row_number() OVER largest_first AS place,
           sum(amount_usd) OVER largest_first AS running_volume,
           count(*) OVER () AS all_transactions,
           sum(amount_usd) OVER () AS all_volume
    WHERE is_flagged = 1 AND amount_usd > 0
    WINDOW largest_first AS (ORDER BY amount_usd DESC ROWS UNBOUNDED PRECEDING)
)
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS top_pct FROM ranked)
SELECT top_pct,
       place AS top_transactions,
       running_volume AS top_volume,
       amount_usd AS smallest_amount,
       (100 * running_volume / all_volume)::{{figure}} AS exposure_pct
WHERE place = ceil(all_transactions * top_pct / 100)
