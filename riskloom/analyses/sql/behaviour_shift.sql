WITH paired AS (
    FROM {{customer_period_profiles}} AS profile
    SELECT customer_key,
           any_value(profile) FILTER (period = 'early') AS early,
           any_value(profile) FILTER (period = 'late') AS late,
           (late['avg_spend'] / nullif(early['avg_spend'], 0))::DECIMAL(31, 12) AS growth
    WHERE total_txn >= 3
    GROUP BY customer_key
    HAVING count(*) = 2
),
shifts AS (
    FROM paired LEFT JOIN dim_customer USING (customer_key)
    SELECT customer_key, full_name, country AS home_country, kyc_status, customer_segment, preferred_channel,
           early.avg_spend AS early_avg_spend, late.avg_spend AS late_avg_spend,
           growth::{{figure}} AS spend_multiplier,
           early.total_txn AS early_total_txn, late.total_txn AS late_total_txn,
           late_total_txn - early_total_txn AS txn_difference,
           early.off_hours_pct AS early_off_hours_pct, late.off_hours_pct AS late_off_hours_pct,
           late_off_hours_pct - early_off_hours_pct AS off_hours_shift,
           early.country_count AS early_country, late.country_count AS late_country,
           if(growth >= 5 AND abs(off_hours_shift) >= 20, 'HIGH RISK - Likely Takeover',
              if(growth >= 3 OR abs(off_hours_shift) >= 15, 'MEDUIM RISK - Investigate', 'Normal Behavior'))
               AS risk_flag
)
FROM shifts ORDER BY spend_multiplier DESC NULLS FIRST, COLUMNS(*) LIMIT 200
