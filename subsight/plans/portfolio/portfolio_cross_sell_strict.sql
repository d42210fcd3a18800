WITH placed AS (
    WITH dated_moves AS (
        SELECT
            * EXCLUDE (edited_at, adds_target),
            coalesce(max(edited_at) FILTER (adds_target), any_value(order_created_ts)) AS decided_at
        FROM ($placed_cross_sell_edits)
        GROUP BY ALL
    )
    SELECT * NOT LIKE '%flavor%' FROM ($move_columns)
),
as_of AS ($pending_edit_holdings),
pending AS ($pending_cross_sell_columns)
SELECT * FROM ($placed_and_pending)
