SELECT DISTINCT ON (customer_id, order_id)
    customer_id, order_id, person_id, event_occurred_ts, event_occurred_date, attribution_source_sk
FROM ($order_candidates)
ORDER BY event_occurred_ts DESC, attribution_source_sk, person_id, event_occurred_date
