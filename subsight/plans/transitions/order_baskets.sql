WITH slots AS (
    SELECT order_id, flatten(list([
        if(c.is_original, 'original ', NULL) || line_item_purchase_type,
        if(c.is_flavor, 'flavor ', NULL) || line_item_purchase_type,
        if(c.is_full_size_b, 'b ', NULL) || line_item_purchase_type
    ])) AS held
    FROM order_lines LEFT JOIN ($product_classes) c USING (product_variant_id)
    WHERE is_qualified_product
    GROUP BY order_id
)
SELECT
    order_id,
    list_contains(held, 'original OTP') AS original_otp,
    list_contains(held, 'original Subscription') AS original_sub,
    list_contains(held, 'flavor OTP') AS flavor_otp,
    list_contains(held, 'flavor Subscription') AS flavor_sub,
    list_contains(held, 'b OTP') AS b_otp,
    list_contains(held, 'b Subscription') AS b_sub
FROM slots
