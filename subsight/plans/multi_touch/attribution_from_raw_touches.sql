WITH journeys(grp, path, converted, non_converted) AS MATERIALIZED (
    SELECT struct_pack(month := date_trunc('month', conversion_ts)::DATE), key_path, 1, 0
    FROM ($collect_conversion_paths)
    UNION ALL
    SELECT struct_pack(month := date_trunc('month', last_touch_date)::DATE), key_path, 0, 1
    FROM ($collect_open_paths)
)
SELECT * FROM ($group_credit)
