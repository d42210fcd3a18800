SELECT 'shop_orders' AS table_name, *
FROM (WITH checked AS (FROM shop_orders) FROM ($column_counts))
UNION ALL
SELECT 'order_lines' AS table_name, *
FROM (WITH checked AS (FROM order_lines) FROM ($column_counts))
UNION ALL
SELECT 'subscription_actions' AS table_name, *
FROM (WITH checked AS (FROM subscription_actions) FROM ($column_counts))
UNION ALL
SELECT 'identity_map' AS table_name, *
FROM (WITH checked AS (FROM identity_map) FROM ($column_counts))
UNION ALL
SELECT 'web_touches' AS table_name, *
FROM (WITH checked AS (FROM web_touches) FROM ($column_counts))
UNION ALL
SELECT 'attribution_sources' AS table_name, *
FROM (WITH checked AS (FROM attribution_sources) FROM ($column_counts))
UNION ALL
SELECT 'order_paths' AS table_name, *
FROM (WITH checked AS (FROM order_paths) FROM ($column_counts))
UNION ALL
SELECT 'open_paths' AS table_name, *
FROM (WITH checked AS (FROM open_paths) FROM ($column_counts))
UNION ALL
SELECT 'status_history' AS table_name, *
FROM (WITH checked AS (FROM status_history) FROM ($column_counts))
UNION ALL
SELECT 'credit_target' AS table_name, *
FROM (WITH checked AS (FROM credit_target) FROM ($column_counts))
