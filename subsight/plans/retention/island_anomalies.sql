WITH windows AS (
    SELECT
        date_trunc('month', start_date)::DATE AS month,
        count(*) AS window_rows,
        count(*) - count(DISTINCT (customer_id, start_date, end_date)) AS duplicate_rows,
        count(*) FILTER (end_date < start_date) AS inverted_rows
    FROM status_history
    WHERE status = 'ACTIVE' AND customer_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    w.*,
    count(i.start_date) AS island_count,
    count(*) FILTER (i.start_date = i.end_date) AS flicker_count,
    count(*) FILTER (i.start_date = i.end_date) / nullif(count(i.start_date), 0) AS flicker_share
FROM windows w LEFT JOIN ($active_islands) i ON date_trunc('month', i.start_date) = w.month
GROUP BY ALL
