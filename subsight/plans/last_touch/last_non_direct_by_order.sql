SELECT DISTINCT ON (customer_id, order_id) * EXCLUDE is_marketing
FROM ($order_candidates)
ORDER BY is_marketing DESC, event_occurred_ts DESC, attribution_source_sk, person_id,
    event_occurred_date, is_order_pending, prior_order_id
