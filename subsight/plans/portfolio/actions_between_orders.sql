SELECT DISTINCT s.* EXCLUDE (subscription_id, order_rank), e.* EXCLUDE (customer_id, is_order_pending)
FROM ($order_sequence) s JOIN ($family_edits) e ON e.customer_id = s.customer_id
WHERE NOT is_order_pending
    AND action_created_ts > prior_order_created_ts AND action_created_ts < order_created_ts
