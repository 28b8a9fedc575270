WITH customers AS (
    FROM dim_customer JOIN fact_transactions USING (customer_key)
    SELECT kyc_status, max(is_flagged IS NOT DISTINCT FROM 1)::INTEGER AS hit
    GROUP BY customer_key, kyc_status
),
statuses AS (
    FROM customers AS own
    SELECT kyc_status, count(*) AS customers, sum(hit)::BIGINT AS customers_hit, avg(hit) AS rate,
           (SELECT avg(hit) FROM customers) AS overall,
           (SELECT avg(hit) FROM customers WHERE kyc_status IS DISTINCT FROM own.kyc_status) AS others_rate,
           (SELECT count(*) FROM customers WHERE kyc_status IS DISTINCT FROM own.kyc_status) AS others
    GROUP BY kyc_status
)
FROM statuses
SELECT kyc_status, customers, customers_hit,
       (100 * rate)::{{figure}} AS hit_pct,
       (rate / nullif(overall, 0))::{{figure}} AS lift,
       ((rate - others_rate) / nullif(sqrt(overall * (1 - overall) * (1 / customers + 1 / nullif(others, 0))), 0))
           ::{{figure}} AS z_score
