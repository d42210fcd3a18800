WITH batch AS (SELECT *, DATE '2025-06-30' AS last_updated FROM ($daily_attribution))
SELECT * EXCLUDE outcome FROM ($upserted_credit)
