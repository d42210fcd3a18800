WITH journeys AS ($daily_journeys)
SELECT grp.*, channel AS unified_attribution_key, * EXCLUDE (grp, channel) FROM ($rule_credit)
