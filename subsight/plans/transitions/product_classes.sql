SELECT DISTINCT
    product_variant_id,
    (is_full_size_a AND (flavor IS NULL OR flavor = 'Original')) IS TRUE AS is_original,
    (is_full_size_a AND flavor IN ('Citrus', 'Tropical', 'Berry')) IS TRUE AS is_flavor,
    is_full_size_b
FROM order_lines
WHERE is_qualified_product AND line_item_purchase_type <> 'Free Gift'
