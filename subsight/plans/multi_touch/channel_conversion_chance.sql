WITH journeys AS (
    SELECT struct_pack(region) AS grp, key_path AS path, converted, non_converted
    FROM ($path_counts) WHERE mta_order_type = 'winback'
)
SELECT
    grp.*, channel AS unified_attribution_key, reach AS reach_probability,
    converts AS conversion_probability, touches AS expected_touches
FROM ($chain_walks)
