WITH contents AS (
    SELECT
        s.* EXCLUDE (subscription_id, order_rank),
        bool_or(is_a AND is_qualified_product AND line_item_purchase_type = 'OTP')
            IS TRUE AS has_a_otp,
        bool_or(is_a AND is_qualified_product AND line_item_purchase_type = 'Subscription')
            IS TRUE AS has_a_sub,
        bool_or(is_b AND line_item_purchase_type = 'OTP') IS TRUE AS has_b_otp,
        bool_or(is_b AND line_item_purchase_type = 'Subscription') IS TRUE AS has_b_sub
    FROM ($order_sequence) s LEFT JOIN order_lines l ON l.order_id = s.order_id
    GROUP BY ALL
),
holdings AS (
    SELECT
        *,
        bool_or(has_a_otp OR has_a_sub) OVER earlier IS TRUE AS held_a,
        bool_or(has_b_otp OR has_b_sub) OVER earlier IS TRUE AS held_b
    FROM contents
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY order_created_ts, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    *,
    has_a_otp AND held_b AND NOT held_a AS is_a_crossell_otp,
    has_a_sub AND held_b AND NOT held_a AS is_a_crossell_sub,
    has_b_otp AND held_a AND NOT held_b AS is_b_crossell_otp,
    has_b_sub AND held_a AND NOT held_b AS is_b_crossell_sub
FROM holdings
