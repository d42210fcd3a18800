SELECT
    customer_id, action_created_ts, order_type, order_id_adjusted, is_order_pending, prior_order_id,
    if(is_original, action, NULL) AS original_action,
    if(is_flavor, action, NULL) AS flavor_action,
    if(is_full_size_b, action, NULL) AS b_action
FROM subscription_actions
LEFT JOIN ($product_classes) ON product_variant = product_variant_id::VARCHAR
