WITH journeys AS ($daily_journeys)
SELECT
    grp.order_date, grp.region, grp.mta_order_type, array_to_string(touches, ' > ') AS model_path,
    sum(converted)::BIGINT AS converted, sum(non_converted)::BIGINT AS non_converted
FROM ($sorted_journeys)
WHERE set_aside IS NULL
GROUP BY ALL
