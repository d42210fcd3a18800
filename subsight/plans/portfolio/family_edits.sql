-- Subscription edits with their verb per product family.
SELECT
    customer_id, action_created_ts, order_type, order_id_adjusted, is_order_pending,
    if(is_a, action, NULL) AS a_action,
    if(is_b, action, NULL) AS b_action
FROM subscription_actions
LEFT JOIN ($product_families) ON product_variant = product_variant_id::VARCHAR
