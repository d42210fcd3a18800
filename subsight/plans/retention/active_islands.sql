-- A window opens an island unless one that started earlier lasts until its start.
WITH windows AS (
    SELECT customer_id, region, start_date, greatest(start_date, coalesce(end_date, 'infinity')) AS end_date
    FROM status_history
    WHERE status = 'ACTIVE' AND customer_id IS NOT NULL AND start_date IS NOT NULL
),
openers AS (
    SELECT DISTINCT customer_id, start_date FROM windows w
    WHERE NOT EXISTS (
        FROM windows e
        WHERE e.customer_id = w.customer_id AND e.start_date < w.start_date AND e.end_date >= w.start_date
    )
)
SELECT
    o.customer_id,
    (row_number() OVER (PARTITION BY o.customer_id ORDER BY o.start_date))::INT AS island_number,
    o.start_date, nullif(max(w.end_date), 'infinity') AS end_date, min(w.region) AS region
FROM windows w ASOF JOIN openers o ON o.customer_id = w.customer_id AND w.start_date >= o.start_date
GROUP BY o.customer_id, o.start_date
