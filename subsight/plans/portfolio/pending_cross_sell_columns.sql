-- Flags and times per pending order, from edits with their holdings in the relation as_of.
WITH dated_moves AS (
    SELECT
        customer_id, order_id, prior_order_id, prior_order_created_ts, move,
        if(move = 'b_crossell_otp', min(action_created_ts), max(action_created_ts)) AS decided_at
    FROM (
        SELECT *,
            CASE
                WHEN a_action = 'added' AND holds_b AND NOT holds_a THEN 'a_crossell_'
                WHEN b_action = 'added' AND holds_a AND NOT holds_b THEN 'b_crossell_'
            END || CASE order_type WHEN 'OTP' THEN 'otp' WHEN 'Sub' THEN 'sub' END AS move
        FROM as_of
        WHERE 'added' IN (a_action, b_action)
    )
    GROUP BY customer_id, order_id, prior_order_id, prior_order_created_ts, move
)
SELECT * NOT LIKE '%flavor%' FROM ($move_columns)
