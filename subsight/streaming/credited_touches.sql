SELECT customer_id, order_id, person_id, event_occurred_ts, event_occurred_date, attribution_source_sk
FROM ($last_non_direct_by_order)
