WITH parts AS (
    FROM {{located_transactions}}
    SELECT date_trunc('month', transaction_date) AS booked,
           coalesce(amount_usd, 0) AS amount,
           unnest(['channel', 'transaction_type', 'country', 'fraud_type']) AS facet,
           unnest([channel, transaction_type, country, fraud_type]) AS value
),
months AS (
    FROM parts
    SELECT DISTINCT booked AS month
    WHERE booked - INTERVAL 1 MONTH IN (SELECT booked FROM parts)
),
changes AS (
    FROM months JOIN parts ON booked BETWEEN month - INTERVAL 1 MONTH AND month
    SELECT strftime(month, '%Y-%m') AS transaction_month, facet, value,
           sum(if(booked < month, amount, 0)) AS previous_volume,
           sum(if(booked = month, amount, 0)) AS total_volume,
           total_volume - previous_volume AS volume_change
    GROUP BY transaction_month, facet, value
)
FROM changes
SELECT *,
       (100 * volume_change / nullif(sum(volume_change) OVER (PARTITION BY transaction_month, facet), 0))::{{figure}}
           AS share_of_change_pct
