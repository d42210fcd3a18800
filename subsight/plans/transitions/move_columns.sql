-- Spreads dated_moves(..., move, decided_at) into a flag and a time per move.
SELECT
    * EXCLUDE (move, decided_at),
    bool_or(move = 'flavor_upsell_otp') IS TRUE AS is_flavor_upsell_otp,
    bool_or(move = 'flavor_upsell_sub') IS TRUE AS is_flavor_upsell_sub,
    bool_or(move = 'flavor_downgrade_otp') IS TRUE AS is_flavor_downgrade_otp,
    bool_or(move = 'flavor_downgrade_sub') IS TRUE AS is_flavor_downgrade_sub,
    bool_or(move = 'a_crossell_otp') IS TRUE AS is_a_crossell_otp,
    bool_or(move = 'a_crossell_sub') IS TRUE AS is_a_crossell_sub,
    bool_or(move = 'b_crossell_otp') IS TRUE AS is_b_crossell_otp,
    bool_or(move = 'b_crossell_sub') IS TRUE AS is_b_crossell_sub,
    max(decided_at) FILTER (move = 'flavor_upsell_otp') AS flavor_upsell_otp_ts,
    max(decided_at) FILTER (move = 'flavor_upsell_sub') AS flavor_upsell_sub_ts,
    max(decided_at) FILTER (move = 'flavor_downgrade_otp') AS flavor_downgrade_otp_ts,
    max(decided_at) FILTER (move = 'flavor_downgrade_sub') AS flavor_downgrade_sub_ts,
    max(decided_at) FILTER (move = 'a_crossell_otp') AS a_crossell_otp_ts,
    max(decided_at) FILTER (move = 'a_crossell_sub') AS a_crossell_sub_ts,
    max(decided_at) FILTER (move = 'b_crossell_otp') AS b_crossell_otp_ts,
    max(decided_at) FILTER (move = 'b_crossell_sub') AS b_crossell_sub_ts
FROM dated_moves
GROUP BY ALL
