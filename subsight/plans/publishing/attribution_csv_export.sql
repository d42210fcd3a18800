SELECT * EXCLUDE removal_effect, DATE '2025-06-30' AS last_updated FROM ($daily_attribution)
