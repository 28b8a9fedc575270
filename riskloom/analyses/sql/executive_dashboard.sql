FROM {{fraud_summary}}
SELECT unnest(['TOTAL TRANSACTIONS REVIWED', 'TOTAL FRAUD EXPOSURE (USD)', 'FRAUD RATE (%)']) AS metric,
       unnest([format('{}', total_transaction), format('${:,}', round(flagged_volume)::BIGINT), flagged_pct || '%'])
           AS value
UNION ALL (
    FROM fact_transactions SELECT 'HIGHEST RISK CHANNEL', channel
    WHERE is_flagged = 1 GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1
)
UNION ALL (
    FROM {{fraud_type_impact}} SELECT 'HIGHEST RISK FRAUD TYPE', fraud_type
    ORDER BY total_volume_flagged DESC NULLS FIRST, fraud_type LIMIT 1
)
UNION ALL
FROM {{accounts_to_freeze}} SELECT 'ACCOUNTS RECOMMEDED FOR FREEZE', format('{}', count(*))
