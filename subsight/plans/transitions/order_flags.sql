WITH history AS ($order_sequence),
baskets AS ($order_baskets),
made AS (
    SELECT h.order_id, list(o.move) AS moves
    FROM history h
    JOIN ($open_moves) o USING (prior_order_id)
    JOIN ($basket_classes) b ON b.order_id = h.order_id AND b.mode = o.mode
    WHERE list_has_any(b.classes, o.targets)
    GROUP BY ALL
)
SELECT
    h.* EXCLUDE order_rank,
    COLUMNS(c.* EXCLUDE order_id) AS "current_\0",
    COLUMNS(p.* EXCLUDE order_id) AS "prior_\0",
    ('flavor_upsell_otp' IN moves) IS TRUE AS is_flavor_upsell_otp,
    ('flavor_upsell_sub' IN moves) IS TRUE AS is_flavor_upsell_sub,
    ('flavor_downgrade_otp' IN moves) IS TRUE AS is_flavor_downgrade_otp,
    ('flavor_downgrade_sub' IN moves) IS TRUE AS is_flavor_downgrade_sub,
    ('a_crossell_otp' IN moves) IS TRUE AS is_a_crossell_otp,
    ('a_crossell_sub' IN moves) IS TRUE AS is_a_crossell_sub,
    ('b_crossell_otp' IN moves) IS TRUE AS is_b_crossell_otp,
    ('b_crossell_sub' IN moves) IS TRUE AS is_b_crossell_sub
FROM history h
LEFT JOIN baskets c ON c.order_id = h.order_id
LEFT JOIN baskets p ON p.order_id = h.prior_order_id
LEFT JOIN made ON made.order_id = h.order_id
WHERE h.order_created_ts >= TIMESTAMP '2024-08-01'
