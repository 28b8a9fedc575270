WITH described AS (
    FROM fact_transactions
    LEFT JOIN (FROM dim_location SELECT location_key, min(country) AS country GROUP BY ALL) USING (location_key)
    LEFT JOIN (FROM dim_merchant SELECT merchant_key, min(merchant_category) AS merchant_category GROUP BY ALL)
        USING (merchant_key)
    LEFT JOIN (
        FROM dim_customer
        SELECT customer_key, min(kyc_status) AS kyc_status, min(customer_segment) AS customer_segment
        GROUP BY ALL
    ) USING (customer_key)
    LEFT JOIN (FROM dim_account SELECT account_key, min(account_type) AS account_type GROUP BY ALL) USING (account_key)
),
combinations AS (
    FROM described
    SELECT channel, transaction_type, is_off_hours, country, merchant_category, kyc_status, customer_segment,
           account_type,
           (8 - bit_count(grouping(
               channel, transaction_type, is_off_hours, country, merchant_category, kyc_status, customer_segment,
               account_type
           )))::INTEGER AS conditions,
           count(*) AS total_transactions,
           count(*) FILTER (is_flagged = 1) AS flagged_transactions,
           coalesce(sum(amount_usd) FILTER (is_flagged = 1), 0)::DECIMAL(22, 2) AS flagged_volume
    GROUP BY CUBE (
        channel, transaction_type, is_off_hours, country, merchant_category, kyc_status, customer_segment, account_type
    )
),
qualifying AS MATERIALIZED (
    FROM combinations
    SELECT *, list_distinct([
        '1' || channel, '2' || transaction_type, '3' || is_off_hours, '4' || country, '5' || merchant_category,
        '6' || kyc_status, '7' || customer_segment, '8' || account_type
    ]) AS items
    WHERE conditions > 0 AND len(items) = conditions
      AND flagged_transactions >= 10
      AND 1000 * flagged_transactions >= (FROM fact_transactions SELECT count(*) WHERE is_flagged = 1)
      AND 100 * flagged_transactions >= 70 * total_transactions
)
FROM qualifying AS own
SELECT * EXCLUDE (flagged_volume, items),
       (100 * flagged_transactions / total_transactions)::{{figure}} AS flagged_pct,
       flagged_volume
WHERE NOT EXISTS (
    FROM qualifying AS part WHERE part.conditions < own.conditions AND list_has_all(own.items, part.items)
)
