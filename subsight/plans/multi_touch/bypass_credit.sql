SELECT * EXCLUDE removal_effect FROM ($daily_attribution)
WHERE unified_attribution_key IN ('MISSING', 'Direct')
