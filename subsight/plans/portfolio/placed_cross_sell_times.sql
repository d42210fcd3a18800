WITH dated_moves AS (
    SELECT
        * EXCLUDE (edited_at, adds_target),
        if(bool_and(adds_target), max(edited_at), any_value(order_created_ts)) AS decided_at
    FROM ($placed_cross_sell_edits)
    GROUP BY ALL
)
SELECT * NOT LIKE '%flavor%' FROM ($move_columns)
