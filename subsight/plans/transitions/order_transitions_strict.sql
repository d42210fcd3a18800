WITH placed AS (
    WITH dated_moves AS (
        SELECT * EXCLUDE (edited_at, adds_target), if(adds_target, edited_at, NULL) AS decided_at
        FROM ($placed_move_edits)
    )
    SELECT * FROM ($move_columns)
),
pending AS (
    WITH dated_moves AS (
        SELECT
            e.customer_id, e.order_id_adjusted AS order_id, e.prior_order_id,
            p.order_created_ts AS prior_order_created_ts,
            if(e.verb = 'added' AND e.class IN o.targets, o.move, NULL) AS move,
            e.action_created_ts AS decided_at
        FROM ($class_edits) e
        LEFT JOIN shop_orders p ON p.order_id = e.prior_order_id
        LEFT JOIN ($open_moves) o
            ON o.prior_order_id = e.prior_order_id AND o.order_type = e.order_type
        WHERE e.is_order_pending
    )
    SELECT * FROM ($move_columns)
)
SELECT * FROM ($placed_and_pending)
