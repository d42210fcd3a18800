WITH dated(table_name, path_date, loaded_date) AS (
    SELECT 'order_paths', order_created_date, loaded_date FROM order_paths JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'open_paths', last_touch_date, loaded_date FROM open_paths
)
SELECT
    table_name, date_trunc('month', path_date)::DATE AS month,
    count(*) AS row_count,
    count(*) FILTER (missed) AS missed_rows,
    max(loaded_date - path_date)::INT AS max_delay_days,
    min(path_date) FILTER (missed) AS backfill_from,
    max(path_date) FILTER (missed) AS backfill_to
FROM (SELECT *, date_trunc('week', loaded_date + 6)::DATE - path_date > 35 AS missed FROM dated)
WHERE path_date IS NOT NULL
GROUP BY ALL
