SELECT DISTINCT person_id, customer_id, unified_region AS region
FROM web_touches LEFT JOIN shop_orders USING (order_id)
WHERE order_id IS NOT NULL
