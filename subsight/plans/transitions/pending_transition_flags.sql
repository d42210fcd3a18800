WITH dated_moves AS (
    SELECT
        e.customer_id, e.order_id_adjusted AS order_id, f.prior_order_id, f.prior_order_created_ts,
        e.action_created_ts, e AS edit,
        if(list_has_any(o.targets, [
            if(original_action = 'added', 'original', NULL),
            if(flavor_action = 'added', 'flavor', NULL),
            if(b_action = 'added', 'b', NULL)
        ]), o.move, NULL) AS move,
        NULL AS decided_at
    FROM ($tag_actions) e
    LEFT JOIN ($order_flags) f ON f.prior_order_id = e.prior_order_id
    LEFT JOIN ($open_moves) o ON o.prior_order_id = f.prior_order_id AND o.order_type = e.order_type
    WHERE e.is_order_pending
)
SELECT DISTINCT COLUMNS('_id|created_ts|^is_') FROM ($move_columns)
