WITH history AS (
    SELECT *, min(order_created_ts) OVER (PARTITION BY customer_id) AS first_ts FROM ($order_sequence)
),
bought AS (
    SELECT DISTINCT
        order_id, unnest([if(is_a AND is_qualified_product, 'a', NULL), if(is_b, 'b', NULL)]) AS family
    FROM order_lines
    WHERE line_item_purchase_type IN ('OTP', 'Subscription')
)
SELECT
    customer_id, family, order_id, order_created_ts, order_rank,
    (order_created_ts::DATE - first_ts::DATE)::INT AS days_since_first_order
FROM history JOIN bought USING (order_id)
WHERE family IS NOT NULL
QUALIFY order_rank = min(order_rank) OVER (PARTITION BY customer_id, family)
