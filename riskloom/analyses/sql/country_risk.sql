WITH countries AS (
    FROM fact_transactions LEFT JOIN dim_location USING (location_key)
    SELECT country, is_high_risk_country,
           count(*) AS total_transactions,
           count(DISTINCT customer_key) AS unique_customer,
           sum(is_flagged)::BIGINT AS flagged_count,
           (100 * flagged_count / count(*))::{{figure}} AS flagged_pct,
           sum(amount_usd) AS total_volume
    GROUP BY ALL
)
FROM countries
SELECT * REPLACE (if(is_high_risk_country = 1, 'Yes', 'No') AS is_high_risk_country),
       (100 * total_volume / nullif(sum(total_volume) OVER (), 0))::{{figure}} AS total_volume_pct
