-- Each distinct touch with the order it led to, or null if it is still open.
SELECT t.person_id, ts, source, first(c.order_id ORDER BY c.conversion_ts, c.order_id) AS order_id
FROM (
    SELECT person_id, event_occurred_ts AS ts,
        coalesce(nullif(attribution_source_sk, ''), 'MISSING') AS source
    FROM web_touches
    WHERE person_id IS NOT NULL AND event_occurred_ts IS NOT NULL AND order_id IS NULL
) t
LEFT JOIN ($checkouts) c ON c.person_id = t.person_id AND c.conversion_ts >= t.ts
GROUP BY ALL
