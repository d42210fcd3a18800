SELECT date_trunc('month', order_created_ts)::DATE AS month, mta_order_type, count(*) AS raw_orders
FROM shop_orders
UNPIVOT (tagged FOR mta_order_type IN (is_winback_order AS winback, is_first_b_order AS first_b))
WHERE tagged AND unified_region = 'NA' AND sales_channel = 'DTC' AND order_created_ts IS NOT NULL
GROUP BY ALL
