WITH candidates AS ($action_candidates),
recent AS (
    SELECT DISTINCT ON (customer_id, order_id, product_action) *
    FROM candidates
    WHERE event_occurred_ts >= action_ts - INTERVAL 30 DAY
    ORDER BY place
)
SELECT
    u.customer_id, u.order_id, u.product_action, u.attribution_source_sk AS unlimited_source,
    r.attribution_source_sk, r.event_occurred_ts, r.person_id,
    r.place IS NOT NULL AS is_attributed,
    r.place IS NULL OR r.attribution_source_sk IS DISTINCT FROM u.attribution_source_sk AS source_changed
FROM candidates u
LEFT JOIN recent r ON r.customer_id = u.customer_id AND r.product_action = u.product_action
    AND r.order_id IS NOT DISTINCT FROM u.order_id
WHERE u.place = 1
