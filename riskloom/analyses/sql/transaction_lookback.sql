WITH countries AS (FROM dim_location SELECT location_key, min(country) AS country GROUP BY location_key)
FROM fact_transactions LEFT JOIN countries USING (location_key)
SELECT transaction_key, transaction_id, customer_key, transaction_datetime, amount_usd,
       count(*) OVER past_hour AS hour_transactions,
       coalesce(sum(amount_usd) OVER past_hour, 0)::DECIMAL(22, 2) AS hour_volume,
       count(*) OVER past_week AS week_transactions,
       coalesce(sum(amount_usd) OVER past_week, 0)::DECIMAL(22, 2) AS week_volume,
       count(DISTINCT merchant_key) OVER past_week AS week_merchants,
       count(DISTINCT country) OVER past_week AS week_countries,
       max(transaction_datetime) OVER history AS previous_at,
       CASE WHEN merchant_key IS NOT NULL THEN rank() OVER at_merchant = 1 END AS new_merchant,
       CASE WHEN country IS NOT NULL THEN rank() OVER in_country = 1 END AS new_country
WHERE customer_key IS NOT NULL AND transaction_datetime IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_key ORDER BY epoch_us(transaction_datetime)),
       past_hour AS (in_time RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
       past_week AS (in_time RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING),
       history AS (in_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       at_merchant AS (PARTITION BY customer_key, merchant_key ORDER BY transaction_datetime),
       in_country AS (PARTITION BY customer_key, country ORDER BY transaction_datetime)
UNION ALL BY NAME
FROM fact_transactions
SELECT transaction_key, transaction_id, customer_key, transaction_datetime, amount_usd
WHERE customer_key IS NULL OR transaction_datetime IS NULL
