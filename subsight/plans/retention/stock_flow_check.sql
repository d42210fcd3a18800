WITH metrics AS ($subscriber_monthly_metrics),
filled AS (
    SELECT month, region, coalesce(max(COLUMNS('opening|net_change|active')), 0)
    FROM (
        FROM metrics
        UNION ALL BY NAME
        SELECT region, unnest(
            generate_series(min(month)::TIMESTAMP, TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)
        )::DATE AS month
        FROM metrics GROUP BY region
    )
    GROUP BY ALL
)
SELECT
    month, region, opening, previous_active, net_change, active,
    opening - previous_active AS carry_gap,
    active - opening - net_change AS flow_gap,
    carry_gap = 0 AND flow_gap = 0 AS is_balanced
FROM (SELECT *, lag(active, 1, 0) OVER (PARTITION BY region ORDER BY month) AS previous_active FROM filled)
