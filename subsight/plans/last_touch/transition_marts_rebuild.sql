WITH marts AS (
    SELECT 'order_flags' AS table_name, * FROM ($order_flags)
    UNION ALL BY NAME SELECT 'order_transitions' AS table_name, * FROM ($order_transitions)
    UNION ALL BY NAME SELECT 'last_non_direct_by_order' AS table_name, * FROM ($last_non_direct_by_order)
    UNION ALL BY NAME SELECT 'last_non_direct_by_action' AS table_name, * FROM ($last_non_direct_by_action)
)
SELECT
    listed.table_name,
    count(marts.table_name) AS row_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    max(order_created_ts) AS latest_order_ts
FROM (VALUES
    ('order_flags'), ('order_transitions'), ('last_non_direct_by_order'), ('last_non_direct_by_action')
) listed(table_name)
LEFT JOIN marts ON marts.table_name = listed.table_name
GROUP BY ALL
