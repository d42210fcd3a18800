WITH returned AS (
    SELECT DISTINCT customer_id, date_trunc('month', start_date)::DATE AS month, true AS by_status
    FROM ($active_islands) WHERE island_number > 1
),
won_back AS (
    SELECT DISTINCT customer_id, date_trunc('month', start_date)::DATE AS month, true AS by_order
    FROM ($engagement_periods) WHERE is_winback
)
SELECT
    month,
    count(*) FILTER (by_status AND by_order) AS in_both,
    count(*) FILTER (by_order IS NULL) AS returning_only,
    count(*) FILTER (by_status IS NULL) AS winback_only,
    in_both / count(*) AS overlap
FROM returned FULL JOIN won_back USING (customer_id, month)
WHERE month <= '2025-06-01'
GROUP BY month
