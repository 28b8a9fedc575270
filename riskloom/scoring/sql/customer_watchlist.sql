WITH own_signals AS (
    FROM (SELECT *, transaction_date >= DATE '2024-05-01' AS is_late FROM fact_transactions)
    SELECT customer_key,
           (100 * sum(is_off_hours) / count(*))::{{figure}} AS off_hours_pct,
           if(customer_key IS NOT NULL AND least(count(*) FILTER (is_late), count(*) FILTER (NOT is_late)) > 3,
              avg(if(is_late, amount_usd, 0)) / nullif(avg(if(NOT is_late, amount_usd, 0)), 0),
              NULL)::{{figure}} AS spend_multiplier
    GROUP BY customer_key
),
signals AS (
    FROM own_signals AS own LEFT JOIN dim_customer USING (customer_key)
    SELECT customer_key, full_name, country, kyc_status, customer_segment, off_hours_pct, spend_multiplier,
           (FROM fact_transactions LEFT JOIN dim_merchant USING (merchant_key)
            SELECT 100 * sum(is_shell_merchant) / count(*)
            WHERE customer_key = own.customer_key)::{{figure}} AS shell_rate_pct,
           (FROM fact_transactions LEFT JOIN dim_location USING (location_key)
            SELECT 100 * sum(is_high_risk_country) / count(*)
            WHERE customer_key = own.customer_key)::{{figure}} AS high_risk_country_rate_pct
),
-- The scorecard: the points that a signal earns from each minimum on.
bands(signal, minimum, points) AS (
    VALUES ('off_hours', 40, 25), ('off_hours', 25, 18), ('off_hours', 10, 10),
           ('spend', 10, 25), ('spend', 5, 18), ('spend', 2, 10),
           ('shell', 50, 20), ('shell', 25, 13), ('shell', 10, 7),
           ('country', 50, 20), ('country', 20, 13), ('country', 5, 6)
),
awarded AS (
    FROM signals
    SELECT *,
           (SELECT coalesce(max(points), 3) FROM bands WHERE signal = 'off_hours' AND minimum <= off_hours_pct)
               AS off_hours_score,
           if(spend_multiplier IS NULL, 0,
              (SELECT coalesce(max(points), 2) FROM bands WHERE signal = 'spend' AND minimum <= spend_multiplier))
               AS spend_multiplier_score,
           (SELECT coalesce(max(points), 1) FROM bands WHERE signal = 'shell' AND minimum <= shell_rate_pct)
               AS shell_merchant_score,
           (SELECT coalesce(max(points), 0) FROM bands
            WHERE signal = 'country' AND minimum <= high_risk_country_rate_pct)
               AS high_risk_country_score,
           CASE kyc_status WHEN 'Expired' THEN 10 WHEN 'Pending' THEN 5 ELSE 0 END AS kyc_status_score
)
FROM (SELECT *, list_sum([*COLUMNS('_score$')])::INTEGER AS total_risk_score FROM awarded)
SELECT *,
       if(total_risk_score >= 70, 'CRITICAL',
          if(total_risk_score >= 50, 'HIGH', if(total_risk_score >= 30, 'MEDUIM', 'LOW'))) AS risk_tier,
       (100 * percent_rank() OVER (ORDER BY total_risk_score))::{{figure}} AS risk_percentile
