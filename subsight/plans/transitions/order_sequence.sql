SELECT
    order_id, customer_id, subscription_id, order_created_ts,
    (row_number() OVER history)::INT AS order_rank,
    lag(order_id) OVER history AS prior_order_id,
    lag(order_created_ts) OVER history AS prior_order_created_ts
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_created_ts IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)
