-- credit_target after merging the relation batch into it by key.
SELECT
    * EXCLUDE is_fresh,
    CASE
        WHEN NOT is_fresh THEN 'kept'
        WHEN count(*) OVER same = 2 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (
    SELECT *, false AS is_fresh FROM credit_target UNION ALL BY NAME SELECT *, true AS is_fresh FROM batch
)
WINDOW same AS (PARTITION BY order_date, region, mta_order_type, unified_attribution_key)
QUALIFY is_fresh = max(is_fresh) OVER same
