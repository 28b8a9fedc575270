FROM {{customer_scores}} JOIN {{checked_transactions}} USING (customer_key)
SELECT customer_key, total_risk_score,
       list_sort(list_distinct(list(account_key))) AS account_keys,
       list_sort(list_distinct(list(if(is_shell, merchant_key, NULL)))) AS shell_merchant_keys,
       count(*) FILTER (is_flagged = 1) AS flagged_transactions,
       coalesce(sum(amount_usd) FILTER (is_flagged = 1), 0) AS flagged_amount,
       coalesce(list(struct_pack(transaction_id, transaction_datetime, amount_usd)
                     ORDER BY amount_usd DESC, transaction_datetime, transaction_id)
                    FILTER (is_flagged = 1 AND amount_usd IS NOT NULL), [])[:10] AS largest_flagged
WHERE total_risk_score >= 50
GROUP BY customer_key, total_risk_score
