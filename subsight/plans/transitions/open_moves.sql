-- The moves that could follow each order: it has a source class and no target class.
SELECT order_id AS prior_order_id, r.*
FROM ($basket_classes) JOIN ($move_rules) r USING (mode)
WHERE list_has_any(classes, sources) AND NOT list_has_any(classes, targets)
