-- Every edit made between two orders, beside each cross-sell flag of the later order.
SELECT
    p.order_id, p.customer_id, p.order_created_ts, p.prior_order_id, p.prior_order_created_ts,
    if(p.raised, r.move, NULL) AS move,
    e.action_created_ts AS edited_at,
    (if(r.kind = 'a_crossell', a_action, b_action) = 'added' AND e.order_type = r.order_type)
        IS TRUE AS adds_target
FROM (UNPIVOT ($customer_portfolios) ON COLUMNS('^is_') INTO NAME flag VALUE raised) p
JOIN ($move_rules) r ON p.flag = 'is_' || r.move
JOIN ($actions_between_orders) e ON e.order_id = p.order_id
