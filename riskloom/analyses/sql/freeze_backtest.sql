WITH dated AS (
    FROM fact_transactions
    SELECT *, is_flagged IS NOT DISTINCT FROM 1 AS flagged
    WHERE account_key IS NOT NULL AND transaction_date IS NOT NULL
),
nights_due AS (
    FROM dated
    SELECT customer_key AS holder, account_key, transaction_date
    WINDOW so_far AS (PARTITION BY customer_key, account_key ORDER BY transaction_date)
    QUALIFY count(*) FILTER (flagged) OVER so_far >= 10
        AND (100 * avg(flagged::INTEGER) OVER so_far)::{{figure}} >= 70
        AND sum(amount_usd) FILTER (flagged) OVER so_far >= 50000
),
judged AS (
    FROM dated
    JOIN (FROM nights_due SELECT holder, account_key, min(transaction_date) AS freeze_date GROUP BY ALL)
        USING (account_key)
    SELECT *, transaction_date > freeze_date AS blocked
    WHERE customer_key IS NOT DISTINCT FROM holder
)
FROM judged
SELECT customer_key, account_key, freeze_date,
       sum(amount_usd) FILTER (flagged AND NOT blocked) AS exposure_until_freeze,
       count(*) FILTER (flagged AND blocked) AS prevented_transactions,
       coalesce(sum(amount_usd) FILTER (flagged AND blocked), 0) AS prevented_exposure,
       count(*) FILTER (NOT flagged AND blocked) AS blocked_clean_transactions,
       coalesce(sum(amount_usd) FILTER (NOT flagged AND blocked), 0) AS blocked_clean_volume
GROUP BY ALL
