WITH dated_moves AS (
    SELECT * EXCLUDE (edited_at, adds_target), if(adds_target IS NOT FALSE, edited_at, NULL) AS decided_at
    FROM ($placed_move_edits)
)
SELECT * FROM ($move_columns)
