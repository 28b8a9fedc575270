-- The action for the flagged_rate_pct and flagged_amount of the enclosing row.
SELECT if(flagged_rate_pct >= 70 AND flagged_amount >= 50000, 'FREEZE IMMEDIATELY',
          if(flagged_rate_pct >= 50 OR flagged_amount >= 25000, 'ESCALATE TO COMPLIANCE',
             if(flagged_rate_pct >= 30, 'ENHANCED MONITORING', 'FLAG FOR REVIEW')))
