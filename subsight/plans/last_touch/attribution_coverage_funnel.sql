SELECT f.order_id, f.customer_id, f.order_created_ts, CASE
    WHEN t.order_id IS NULL THEN 'no_action'
    WHEN t.max_action_timestamp IS NULL THEN 'no_action_time'
    WHEN NOT EXISTS (
        FROM identity_map i WHERE i.customer_id = f.customer_id AND i.person_id IS NOT NULL
    ) THEN 'no_person'
    WHEN c.order_id IS NULL THEN 'no_touch'
    WHEN NOT c.any_marketing THEN 'direct_or_unknown'
    ELSE 'attributed'
END AS outcome
FROM (SELECT * FROM ($order_flags) WHERE greatest(*COLUMNS('^is_'))) f
LEFT JOIN ($order_transitions) t ON t.order_id = f.order_id AND NOT t.is_order_pending
LEFT JOIN (
    SELECT order_id, bool_or(is_marketing) AS any_marketing
    FROM ($order_candidates) WHERE NOT is_order_pending GROUP BY ALL
) c ON c.order_id = f.order_id
