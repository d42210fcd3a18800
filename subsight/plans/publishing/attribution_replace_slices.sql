WITH batches AS MATERIALIZED ($attribution_csv_export),
written AS MATERIALIZED ($published_slices),
tagged AS (
    SELECT *, 'before' AS side FROM credit_target
    UNION ALL BY NAME SELECT *, 'batch' AS side FROM batches
    UNION ALL BY NAME SELECT *, 'after' AS side FROM written
    UNION ALL BY NAME SELECT *, 'gone' AS side FROM (
        SELECT order_date, region, mta_order_type, unified_attribution_key FROM credit_target
        EXCEPT
        SELECT order_date, region, mta_order_type, unified_attribution_key FROM written
    )
)
SELECT
    order_date, region,
    bool_or(side = 'batch') AS replaced,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    count(*) FILTER (side = 'gone') AS orphans_removed,
    sum(markov_conversions) FILTER (side = 'after') AS markov_after
FROM tagged
GROUP BY ALL
