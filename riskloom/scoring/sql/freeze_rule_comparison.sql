WITH named AS (
    SELECT account_key, 'dashboard' AS rule FROM {{accounts_to_freeze}}
    UNION ALL
    SELECT account_key, 'actions' FROM {{often_flagged_accounts}} WHERE recommended_actions = 'FREEZE IMMEDIATELY'
    UNION ALL
    SELECT account_key, 'tier' FROM {{freeze_candidates}}
)
FROM named
SELECT account_key,
       bool_or(rule = 'dashboard') AS by_dashboard,
       bool_or(rule = 'actions') AS by_action_list,
       bool_or(rule = 'tier') AS by_tier
WHERE account_key IS NOT NULL
GROUP BY account_key
