WITH qualified AS (
    SELECT *, order_created_ts::DATE AS day, (day - lag(day) OVER history)::INT AS gap
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_created_ts IS NOT NULL
        AND order_id IN (SELECT order_id FROM order_lines WHERE is_qualified_product)
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (gap >= 180) OVER history)::INT AS period_number
    FROM qualified
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)
)
SELECT
    customer_id, period_number,
    first(order_id ORDER BY order_created_ts, order_id) AS first_order_id,
    min(day) AS start_date, max(day) AS last_order_date, count(*) AS order_count,
    max(gap) FILTER (gap >= 180) AS gap_days,
    period_number > 1 AS is_winback
FROM numbered
GROUP BY ALL
