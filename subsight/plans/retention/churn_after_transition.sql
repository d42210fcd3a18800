WITH counted AS (
    SELECT f.*, (end_date <= order_created_ts::DATE + 90) IS TRUE AS has_churned
    FROM ($order_flags) f JOIN ($active_islands) USING (customer_id)
    WHERE prior_order_id IS NOT NULL AND order_created_ts::DATE + 90 <= '2025-06-30'
        AND start_date <= order_created_ts::DATE AND (order_created_ts::DATE < end_date) IS NOT FALSE
),
moves AS (
    SELECT order_id, flag[4:] AS move
    FROM (UNPIVOT counted ON COLUMNS('^is_') INTO NAME flag VALUE raised)
    WHERE raised
),
rates AS (
    SELECT
        coalesce(move, 'none') AS product_action, count(*) AS order_count,
        count(DISTINCT customer_id) AS customer_count, count(*) FILTER (has_churned) AS churned_orders,
        churned_orders / order_count AS churn_rate
    FROM counted LEFT JOIN moves USING (order_id)
    GROUP BY 1
)
SELECT *, churn_rate / nullif((SELECT churn_rate FROM rates WHERE product_action = 'none'), 0) AS churn_ratio
FROM rates
