SELECT DISTINCT
    product_variant_id,
    (paid AND is_a AND is_qualified_product) IS TRUE AS is_a,
    (paid AND is_b) IS TRUE AS is_b
FROM (SELECT *, line_item_purchase_type <> 'Free Gift' AS paid FROM order_lines)
