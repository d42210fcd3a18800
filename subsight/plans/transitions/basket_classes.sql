-- Per order and mode, the list of classes it holds.
SELECT order_id, split_part(slot, '_', 2) AS mode, list(split_part(slot, '_', 1)) AS classes
FROM (UNPIVOT ($order_baskets) ON COLUMNS(* EXCLUDE order_id) INTO NAME slot VALUE held)
WHERE held
GROUP BY ALL
