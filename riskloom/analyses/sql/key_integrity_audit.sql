WITH links(child_table, key_column) AS (
    SELECT 'fact_transactions', unnest(['customer_key', 'account_key', 'merchant_key', 'location_key', 'date_key'])
    UNION ALL SELECT 'dim_account', 'customer_key'
    UNION ALL SELECT 'dim_customer', 'location_key'
),
children(child, name, key) AS (
    SELECT 'fact_transactions',
           unnest(['customer_key', 'account_key', 'merchant_key', 'location_key', 'date_key']),
           unnest([customer_key, account_key, merchant_key, location_key, date_key])
    FROM fact_transactions
    UNION ALL SELECT 'dim_account', 'customer_key', customer_key FROM dim_account
    UNION ALL SELECT 'dim_customer', 'location_key', location_key FROM dim_customer
),
parents(name, key) AS (
    SELECT 'customer_key', customer_key FROM dim_customer
    UNION ALL SELECT 'account_key', account_key FROM dim_account
    UNION ALL SELECT 'merchant_key', merchant_key FROM dim_merchant
    UNION ALL SELECT 'location_key', location_key FROM dim_location
    UNION ALL SELECT 'date_key', date_key FROM dim_date
),
orphans AS (FROM children ANTI JOIN parents USING (name, key)),
repeated AS (SELECT name, key FROM parents GROUP BY ALL HAVING count(*) > 1),
joined AS (FROM children LEFT JOIN parents USING (name, key)),
unused AS (
    FROM (SELECT child_table AS child, name, key FROM links JOIN parents ON name = key_column)
    ANTI JOIN children USING (child, name, key)
)
FROM links
SELECT *,
       (SELECT count(*) FROM children WHERE child = child_table AND name = key_column) AS child_rows,
       (SELECT count(*) - count(key) FROM children WHERE child = child_table AND name = key_column) AS null_rows,
       (SELECT count(key) FROM orphans WHERE child = child_table AND name = key_column) AS orphan_rows,
       (SELECT count(DISTINCT key) FROM orphans WHERE child = child_table AND name = key_column) AS orphan_keys,
       (SELECT count(key) FROM repeated WHERE name = key_column) AS repeated_parent_keys,
       (SELECT count(DISTINCT key) FROM unused WHERE child = child_table AND name = key_column) AS unused_parent_keys,
       (SELECT count(*) FROM joined WHERE child = child_table AND name = key_column) AS joined_rows
