-- Every product action with every touch in its window, numbered from the best claim down.
SELECT *, row_number() OVER (
    PARTITION BY customer_id, order_id, product_action
    ORDER BY is_marketing DESC, event_occurred_ts DESC, attribution_source_sk, person_id,
        event_occurred_date, is_order_pending, prior_order_id
) AS place
FROM ($unpivot_transitions) JOIN ($linked_touches) USING (customer_id)
WHERE event_occurred_ts > prior_order_created_ts AND event_occurred_ts <= action_ts
    AND customer_id IN (SELECT customer_id FROM ($order_sequence))
