SELECT DISTINCT ON (customer_id, order_id, attribution_source_sk, event_occurred_date)
    customer_id, order_id, attribution_source_sk, event_occurred_date, event_occurred_ts, person_id
FROM ($order_candidates)
ORDER BY event_occurred_ts DESC, person_id
