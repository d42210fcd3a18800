WITH reviewed AS (SELECT * FROM shop_orders WHERE unified_region = 'NA' AND sales_channel = 'DTC'),
tagged AS (
    SELECT order_id, mta_order_type, order_created_ts, has_tag FROM reviewed
    UNPIVOT (has_tag FOR mta_order_type IN (is_winback_order AS winback, is_first_b_order AS first_b))
    WHERE has_tag
),
credited AS (
    SELECT order_id, mta_order_type, order_created_date,
        row_number() OVER (PARTITION BY order_id, mta_order_type) AS nth
    FROM (
        SELECT DISTINCT order_id, mta_order_type, order_created_date, marketing_channel_touchpoints,
            coalesce(nullif(unified_attribution_key_touchpoints, ''), 'MISSING')
        FROM reviewed JOIN order_paths USING (order_id)
        WHERE mta_order_type IN ('first_b', 'winback')
    )
),
ledger(day, mta_order_type, cause, amount) AS (
    SELECT order_created_date, mta_order_type,
        CASE WHEN nth > 1 THEN 'extra_path' WHEN has_tag THEN 'other_month' ELSE 'no_tag' END, 1
    FROM credited LEFT JOIN tagged USING (order_id, mta_order_type)
    UNION ALL
    SELECT order_created_ts::DATE, t.mta_order_type, if(nth = 1, 'other_month', 'no_path'), -1
    FROM tagged t
    LEFT JOIN credited c ON c.order_id = t.order_id AND c.mta_order_type = t.mta_order_type AND nth = 1
)
SELECT date_trunc('month', day)::DATE AS month, mta_order_type, cause, sum(amount)::BIGINT AS diff
FROM ledger
WHERE day IS NOT NULL
GROUP BY ALL
HAVING diff <> 0
