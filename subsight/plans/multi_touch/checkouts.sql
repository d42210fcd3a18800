-- Each person's conversions, timed at their earliest event.
SELECT person_id, order_id, min(event_occurred_ts) AS conversion_ts
FROM web_touches
WHERE person_id IS NOT NULL AND event_occurred_ts IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
