WITH runs AS (SELECT [DATE '2025-06-16', DATE '2025-06-23', DATE '2025-06-30'] AS dates),
cases(order_date, region, mta_order_type, path, channel_path, id, converted, loaded_date) AS (
    SELECT order_created_date, unified_region, mta_order_type,
        coalesce(nullif(unified_attribution_key_touchpoints, ''), 'MISSING'),
        marketing_channel_touchpoints, order_id, 1, min(loaded_date)
    FROM order_paths JOIN shop_orders USING (order_id)
    WHERE sales_channel = 'DTC' AND mta_order_type IN ('first_b', 'winback')
    GROUP BY ALL
    UNION ALL
    SELECT last_touch_date, region, 'winback',
        coalesce(nullif(unified_attribution_key_touchpoints, ''), 'MISSING'),
        marketing_channel_touchpoints, person_id, 0, min(loaded_date)
    FROM open_paths JOIN ($person_regions) USING (person_id)
    WHERE region IS NOT NULL
    GROUP BY ALL
),
journeys AS MATERIALIZED (
    SELECT
        struct_pack(last_updated, order_date, region, mta_order_type) AS grp,
        path, converted, 1 - converted AS non_converted
    FROM (SELECT *, unnest((SELECT dates FROM runs)) AS last_updated FROM cases)
    WHERE loaded_date <= last_updated AND order_date BETWEEN last_updated - 35 AND last_updated
),
batches AS (SELECT * EXCLUDE removal_effect FROM ($group_credit))
SELECT * FROM ($published_slices)
