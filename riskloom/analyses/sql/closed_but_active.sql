FROM {{often_flagged_accounts}}
SELECT * EXCLUDE (recommended_actions)
WHERE recommended_actions = 'FREEZE IMMEDIATELY'
  AND account_key IN (SELECT account_key FROM dim_account WHERE lower(trim(account_status, ' ')) = 'closed')
