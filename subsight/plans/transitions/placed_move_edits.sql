-- Every edit of a placed order, beside each of the order's flags and that flag's rule.
SELECT
    f.order_id, f.customer_id, f.order_created_ts, f.prior_order_id, f.prior_order_created_ts,
    if(f.raised, r.move, NULL) AS move,
    coalesce(e.action_created_ts, f.order_created_ts) AS edited_at,
    e.verb = 'added' AND e.order_type = r.order_type AS adds_target
FROM (UNPIVOT ($order_flags) ON COLUMNS('^is_') INTO NAME flag VALUE raised) f
JOIN ($move_rules) r ON f.flag = 'is_' || r.move
JOIN ($class_edits) e ON e.order_id_adjusted = f.order_id
WHERE NOT e.is_order_pending AND e.class IN r.targets
