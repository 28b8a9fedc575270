WITH links AS (
    FROM (SELECT DISTINCT customer_key, merchant_key FROM {{checked_transactions}} WHERE is_shell)
    SELECT *, count(*) OVER (PARTITION BY merchant_key) AS customers
    WHERE customer_key IS NOT NULL
)
FROM links AS a JOIN links AS b ON a.customer_key = b.customer_key AND a.merchant_key < b.merchant_key
SELECT a.merchant_key AS merchant_a, b.merchant_key AS merchant_b,
       a.customers AS customers_a, b.customers AS customers_b,
       count(*) AS shared_customers,
       (100 * shared_customers / (customers_a + customers_b - shared_customers))::{{figure}} AS overlap_pct
GROUP BY merchant_a, merchant_b, customers_a, customers_b
