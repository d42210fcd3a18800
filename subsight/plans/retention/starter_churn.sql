SELECT
    date_trunc('month', start_date)::DATE AS month, region,
    if(island_number = 1, 'new', 'returning') AS island_kind,
    count(*) AS started,
    count(*) FILTER (end_date <= last_day(start_date)) AS churned,
    count(*) FILTER (end_date <= last_day(start_date)) / count(*) AS churn_rate
FROM ($active_islands)
WHERE start_date <= '2025-06-30'
GROUP BY ALL
