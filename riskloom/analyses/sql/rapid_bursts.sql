FROM {{rapid_runs}} WHERE transactions >= 5
