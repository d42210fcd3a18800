SELECT
    last_touch_date AS order_date, region, 'winback' AS mta_order_type,
    coalesce(nullif(unified_attribution_key_touchpoints, ''), 'MISSING') AS key_path,
    marketing_channel_touchpoints AS channel_path,
    count(DISTINCT person_id) AS non_converted
FROM open_paths JOIN ($person_regions) USING (person_id)
WHERE last_touch_date IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
