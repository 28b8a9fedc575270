FROM transaction_updates AS correction JOIN fact_transactions AS fact USING (transaction_key)
SELECT DISTINCT update_id, fact.transaction_datetime, transaction_key, correction.fraud_type, correction.amount_usd,
       ((epoch_us(received_at) - epoch_us(fact.transaction_datetime)) / 36e8)::DECIMAL(31, 12)::DECIMAL(22, 2)
           AS delay_hours
WHERE correction.is_flagged = 1 AND is_deleted IS DISTINCT FROM 1 AND fact.is_flagged IS DISTINCT FROM 1
  AND fact.transaction_datetime BETWEEN received_at - INTERVAL 720 HOURS AND received_at
