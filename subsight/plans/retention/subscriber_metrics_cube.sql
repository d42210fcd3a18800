WITH months AS ($island_months),
periods AS (
    SELECT *, 'month' AS grain, month AS period_start, true AS is_last FROM months
    UNION ALL SELECT *, 'quarter', date_trunc('quarter', month)::DATE, month(month) % 3 = 0 FROM months
    UNION ALL SELECT *, 'year', date_trunc('year', month)::DATE, month(month) = 12 FROM months
    UNION ALL SELECT *, 'all', min(month) OVER (), false FROM months
)
SELECT
    grain, period_start,
    ['region_band', 'region', 'band', 'total'][1 + grouping(region, tenure_band)] AS slice_by,
    region, tenure_band,
    count(*) FILTER (is_opening AND month = period_start) AS opening,
    count(*) FILTER (is_new) AS new_subscribers,
    count(*) FILTER (is_returning) AS returning_subscribers,
    count(*) FILTER (is_churned) AS churned,
    new_subscribers + returning_subscribers - churned AS net_change,
    count(*) FILTER (is_active AND (is_last OR month = '2025-06-01')) AS active,
    churned / nullif(opening, 0) AS churn_rate
FROM periods
GROUP BY grain, period_start, CUBE (region, tenure_band)
