WITH dated_moves AS (
    SELECT
        e.customer_id, e.order_id_adjusted AS order_id, f.prior_order_id, f.prior_order_created_ts,
        if(e.verb = 'added' AND e.class IN o.targets, o.move, NULL) AS move,
        e.action_created_ts AS decided_at
    FROM ($class_edits) e
    LEFT JOIN ($order_flags) f ON f.prior_order_id = e.prior_order_id
    LEFT JOIN ($open_moves) o ON o.prior_order_id = f.prior_order_id AND o.order_type = e.order_type
    WHERE e.is_order_pending
)
SELECT * FROM ($move_columns)
