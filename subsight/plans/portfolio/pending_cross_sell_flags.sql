SELECT DISTINCT
    customer_id, order_id, prior_order_id, prior_order_created_ts, action_created_ts,
    (gains_a AND order_type = 'OTP') IS TRUE AS is_a_crossell_otp,
    (gains_a AND order_type = 'Sub') IS TRUE AS is_a_crossell_sub,
    (gains_b AND order_type = 'OTP') IS TRUE AS is_b_crossell_otp,
    (gains_b AND order_type = 'Sub') IS TRUE AS is_b_crossell_sub
FROM (
    SELECT
        *,
        a_action = 'added' AND holds_b > holds_a AS gains_a,
        b_action = 'added' AND holds_a > holds_b AS gains_b
    FROM ($portfolio_as_of)
)
WHERE 'added' IN (a_action, b_action)
