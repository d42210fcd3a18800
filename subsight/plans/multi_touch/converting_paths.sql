SELECT
    order_created_date AS order_date, unified_region AS region, mta_order_type,
    coalesce(nullif(unified_attribution_key_touchpoints, ''), 'MISSING') AS key_path,
    marketing_channel_touchpoints AS channel_path,
    count(DISTINCT order_id) AS converted
FROM shop_orders JOIN order_paths USING (order_id)
WHERE sales_channel = 'DTC' AND order_created_date IS NOT NULL
    AND mta_order_type IN ('first_b', 'winback')
GROUP BY ALL
