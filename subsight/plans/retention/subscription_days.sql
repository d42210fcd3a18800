-- Every day up to the as-of date that an active window covers.
SELECT DISTINCT subscription_id, customer_id, region, unnest(range(
    start_date::TIMESTAMP, least(end_date, DATE '2025-07-01')::TIMESTAMP, INTERVAL 1 DAY
))::DATE AS day
FROM status_history
WHERE status = 'ACTIVE' AND subscription_id IS NOT NULL AND start_date IS NOT NULL
