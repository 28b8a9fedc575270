WITH countries AS (
    FROM fact_transactions
    JOIN (SELECT DISTINCT location_key, country FROM dim_location WHERE is_high_risk_country = 1) USING (location_key)
    SELECT country, count(*) AS total_transactions, sum(amount_usd) AS total_volume
    WHERE country IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (is_flagged = 1) = count(*)
),
portfolio AS (SELECT nullif(sum(amount_usd), 0) FROM fact_transactions)
FROM countries
SELECT *,
       (100 * total_volume / (FROM portfolio))::{{figure}} AS portfolio_pct,
       sum(total_volume) OVER () AS combined_volume,
       (100 * combined_volume / (FROM portfolio))::{{figure}} AS combined_pct
