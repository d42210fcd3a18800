WITH lasting AS (
    SELECT customer_id, island_number,
        island_number = min(island_number) OVER (PARTITION BY customer_id) AS is_first
    FROM ($active_islands)
    WHERE end_date IS DISTINCT FROM start_date
)
SELECT
    month, region,
    count(*) FILTER (is_opening) AS opening,
    count(*) FILTER (is_new) AS new_subscribers,
    count(*) FILTER (is_returning) AS returning_subscribers,
    count(*) FILTER (is_churned) AS churned,
    churned / nullif(opening, 0) AS churn_rate,
    count(*) FILTER (NOT is_opening AND is_first) AS clean_new,
    count(*) FILTER (NOT is_opening AND NOT is_first) AS clean_returning,
    count(is_first) FILTER (is_churned) AS clean_churned,
    clean_churned / nullif(opening, 0) AS clean_churn_rate
FROM ($island_months) LEFT JOIN lasting USING (customer_id, island_number)
GROUP BY month, region
