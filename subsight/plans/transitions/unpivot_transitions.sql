SELECT
    customer_id, order_id, is_order_pending, order_created_ts, prior_order_id, prior_order_created_ts,
    product_action, coalesce(decided_at, order_created_ts) AS action_ts
FROM ($order_transitions) UNPIVOT INCLUDE NULLS ((raised, decided_at) FOR product_action IN (
    (is_flavor_upsell_otp, flavor_upsell_otp_ts) AS flavor_upsell_otp,
    (is_flavor_upsell_sub, flavor_upsell_sub_ts) AS flavor_upsell_sub,
    (is_flavor_downgrade_otp, flavor_downgrade_otp_ts) AS flavor_downgrade_otp,
    (is_flavor_downgrade_sub, flavor_downgrade_sub_ts) AS flavor_downgrade_sub,
    (is_a_crossell_otp, a_crossell_otp_ts) AS a_crossell_otp,
    (is_a_crossell_sub, a_crossell_sub_ts) AS a_crossell_sub,
    (is_b_crossell_otp, b_crossell_otp_ts) AS b_crossell_otp,
    (is_b_crossell_sub, b_crossell_sub_ts) AS b_crossell_sub
))
WHERE raised
