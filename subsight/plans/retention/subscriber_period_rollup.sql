WITH metrics AS ($subscriber_monthly_metrics),
periods AS (
    SELECT *, 'quarter' AS grain, date_trunc('quarter', month)::DATE AS period_start,
        month(month) IN (3, 6, 9, 12) AS is_last
    FROM metrics
    UNION ALL SELECT *, 'year', date_trunc('year', month)::DATE, month(month) = 12 FROM metrics
    UNION ALL SELECT *, 'all', min(month) OVER (), false FROM metrics
)
SELECT *, churned / nullif(opening, 0) AS churn_rate
FROM (
    SELECT
        grain, period_start, region,
        sum(if(month = period_start, opening, 0))::BIGINT AS opening,
        sum(COLUMNS('_subscribers|churned|net_change'))::BIGINT,
        sum(if(is_last OR month = '2025-06-01', active, 0))::BIGINT AS active
    FROM periods
    GROUP BY ALL
)
