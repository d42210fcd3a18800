WITH stock AS (
    SELECT region, day, count(DISTINCT subscription_id) AS held
    FROM ($subscription_days) WHERE region IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT region,
        unnest(generate_series(min(day)::TIMESTAMP, TIMESTAMP '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM stock GROUP BY region
)
SELECT
    day AS flow_date, region,
    count(*) FILTER (flow = 'acquired') AS acquired,
    count(*) FILTER (flow = 'churned') AS churned,
    acquired - churned AS net_change,
    coalesce(any_value(held), 0) AS active
FROM calendar
LEFT JOIN stock USING (region, day)
LEFT JOIN ($subscription_day_changes) USING (region, day)
GROUP BY day, region
