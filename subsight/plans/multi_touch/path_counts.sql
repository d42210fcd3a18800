SELECT
    order_date, region, mta_order_type, key_path, channel_path,
    coalesce(max(converted), 0) AS converted, coalesce(max(non_converted), 0) AS non_converted
FROM (($converting_paths) UNION ALL BY NAME ($non_converting_paths))
GROUP BY ALL
