SELECT
    person_id,
    string_agg(source, ' > ' ORDER BY ts, source) AS key_path,
    count(*) AS touch_count,
    max(ts)::DATE AS last_touch_date
FROM ($journey_touches)
WHERE order_id IS NULL
GROUP BY ALL
