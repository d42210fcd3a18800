WITH journeys AS ($daily_journeys)
SELECT
    grp.order_date, grp.region, grp.mta_order_type,
    if(bool_or(set_aside IS NULL), 'no_conversions', 'no_model_paths') AS reason,
    sum(converted)::BIGINT AS converted, sum(non_converted)::BIGINT AS non_converted,
    count(DISTINCT touches) FILTER (set_aside IS NULL) AS model_path_count
FROM ($sorted_journeys)
GROUP BY ALL
HAVING sum(if(set_aside IS NULL, converted, 0)) = 0
