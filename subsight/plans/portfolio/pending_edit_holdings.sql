-- Every pending edit with the orders at the latest time before it, and what was held after them.
SELECT DISTINCT
    e.customer_id, e.order_id_adjusted AS order_id, action_created_ts, order_type, a_action, b_action,
    p.order_id AS prior_order_id, p.order_created_ts AS prior_order_created_ts,
    (held_a OR has_a_otp OR has_a_sub) IS TRUE AS holds_a,
    (held_b OR has_b_otp OR has_b_sub) IS TRUE AS holds_b
FROM (
    SELECT *, (
        SELECT max(o.order_created_ts) FROM shop_orders o
        WHERE o.customer_id = f.customer_id AND o.order_created_ts < f.action_created_ts
    ) AS last_ordered
    FROM ($family_edits) f
    WHERE is_order_pending
) e
LEFT JOIN ($customer_portfolios) p
    ON p.customer_id = e.customer_id AND p.order_created_ts = e.last_ordered
