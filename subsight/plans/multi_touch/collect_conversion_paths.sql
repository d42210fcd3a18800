SELECT
    person_id, order_id, conversion_ts,
    string_agg(source, ' > ' ORDER BY ts, source) AS key_path,
    count(source) AS touch_count,
    min(ts) AS first_touch_ts
FROM ($checkouts) LEFT JOIN ($journey_touches) USING (person_id, order_id)
GROUP BY ALL
