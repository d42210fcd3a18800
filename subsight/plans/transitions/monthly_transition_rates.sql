SELECT
    date_trunc('month', f.order_created_ts)::DATE AS month,
    o.unified_region AS region,
    flag[4:] AS product_action,
    count(*) AS repeat_orders,
    count(*) FILTER (raised) AS flagged_orders,
    count(DISTINCT f.customer_id) FILTER (raised) AS flagged_customers,
    count(*) FILTER (raised) / count(*) AS rate
FROM (UNPIVOT ($order_flags) ON COLUMNS('^is_') INTO NAME flag VALUE raised) f
JOIN shop_orders o USING (order_id)
WHERE prior_order_id IS NOT NULL
GROUP BY ALL
