SELECT
    date_trunc('month', f.order_created_ts)::DATE AS month,
    flag[4:] AS product_action,
    count(*) FILTER (by_order AND by_portfolio) AS in_both,
    count(*) FILTER (by_order AND NOT by_portfolio) AS previous_order_only,
    count(*) FILTER (by_portfolio AND NOT by_order) AS portfolio_only,
    count(*) FILTER (NOT by_order AND NOT by_portfolio) AS in_neither
FROM (UNPIVOT ($order_flags) ON COLUMNS('^is_') INTO NAME flag VALUE by_order) f
JOIN (UNPIVOT ($customer_portfolios) ON COLUMNS('^is_') INTO NAME flag VALUE by_portfolio)
    USING (order_id, flag)
GROUP BY ALL
