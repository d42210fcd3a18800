-- Every transition row with every touch in its window.
SELECT *
FROM ($order_transitions) JOIN ($linked_touches) USING (customer_id)
WHERE event_occurred_ts > prior_order_created_ts AND event_occurred_ts <= max_action_timestamp
