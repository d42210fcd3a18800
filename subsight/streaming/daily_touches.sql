SELECT
    person_id, attribution_source_sk, event_occurred_date,
    max(event_occurred_ts) AS event_occurred_ts, count(*) AS delivered_rows
FROM web_touches
WHERE person_id IS NOT NULL AND web_touches.event_occurred_ts IS NOT NULL
GROUP BY ALL
