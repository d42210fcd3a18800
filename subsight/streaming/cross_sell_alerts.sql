SELECT DISTINCT
    customer_id, order_id, action_created_ts,
    if(holds_a, 'b', 'a') || '_crossell_' || lower(order_type) AS product_action
FROM (
    SELECT * EXCLUDE (prior_order_id, holds_a, holds_b),
        bool_or(holds_a) AS holds_a, bool_or(holds_b) AS holds_b
    FROM ($pending_edit_holdings)
    GROUP BY ALL
)
WHERE order_type IN ('OTP', 'Sub') AND holds_a <> holds_b AND if(holds_a, b_action, a_action) = 'added'
