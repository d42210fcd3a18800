WITH months AS (
    SELECT *, coalesce(end_date, 'infinity') AS ends, unnest(generate_series(
        date_trunc('month', start_date)::TIMESTAMP, least(end_date, DATE '2025-06-30')::TIMESTAMP,
        INTERVAL 1 MONTH
    ))::DATE AS month
    FROM ($active_islands)
)
SELECT
    customer_id, island_number, month, region,
    island_number = 1 AND start_date >= month AS is_new,
    island_number > 1 AND start_date >= month AS is_returning,
    ends <= last_day(month) AS is_churned,
    start_date < month AS is_opening,
    ends > last_day(month) AS is_active,
    if(is_opening, month - start_date, NULL)::INT AS tenure_days,
    len([edge FOR edge IN [1, 61, 122, 213, 365, 730] IF edge <= month - start_date])::INT AS tenure_band,
    month >= '2024-11-01' AS is_validated_month
FROM months
