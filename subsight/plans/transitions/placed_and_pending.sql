-- Stacks the relations placed and pending, and sums up the decision times of each row.
SELECT
    *,
    len(list_distinct(list_value(*COLUMNS('_(otp|sub)_ts'))))::INT AS unique_action_ts_count,
    greatest(*COLUMNS('_(otp|sub)_ts')) AS max_action_timestamp
FROM (
    SELECT customer_id, order_id, false AS is_order_pending, * EXCLUDE (customer_id, order_id)
    FROM placed
    UNION ALL BY NAME
    SELECT *, true AS is_order_pending FROM pending
)
