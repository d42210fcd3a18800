-- One row per move: the classes it leads to and from, and its mode as edits spell it.
SELECT kind || '_' || lower(order_type) AS move, lower(order_type) AS mode, *
FROM (
    SELECT *, unnest(['OTP', 'Sub']) AS order_type
    FROM (VALUES
        ('flavor_upsell', ['flavor'], ['original']),
        ('flavor_downgrade', ['original'], ['flavor']),
        ('a_crossell', ['original', 'flavor'], ['b']),
        ('b_crossell', ['b'], ['original', 'flavor'])
    ) kinds(kind, targets, sources)
)
