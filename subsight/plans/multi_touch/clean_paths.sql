WITH distinct_paths AS (
    SELECT
        unified_attribution_key_touchpoints AS raw_path,
        if(raw_path NOT IN ('', 'None'), raw_path, 'MISSING') AS path,
        string_split(path, ' > ') AS touches,
        list_max([if(t <> 'Direct', i, NULL) FOR t, i IN touches]) AS last_channel,
        row_count
    FROM (
        SELECT unified_attribution_key_touchpoints, count(*) AS row_count
        FROM (FROM order_paths UNION ALL BY NAME FROM open_paths)
        GROUP BY ALL
    )
)
SELECT
    raw_path,
    if(last_channel IS NULL, path, array_to_string(touches[:last_channel], ' > ')) AS clean_path,
    contains(path, 'MISSING') AS is_missing,
    last_channel IS NULL AS is_direct_only,
    row_count
FROM distinct_paths
