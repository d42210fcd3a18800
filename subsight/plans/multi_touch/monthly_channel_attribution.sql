WITH journeys AS MATERIALIZED (
    SELECT
        struct_pack(month := date_trunc('month', order_date)::DATE, region := region,
            mta_order_type := mta_order_type) AS grp,
        channel_path AS path, converted, non_converted
    FROM ($path_counts)
)
SELECT * RENAME (unified_attribution_key AS marketing_channel) FROM ($group_credit)
