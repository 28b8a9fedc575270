FROM {{often_flagged_accounts}} SELECT * EXCLUDE (last_transaction_date)
