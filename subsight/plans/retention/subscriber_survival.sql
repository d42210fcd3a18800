WITH exits AS (
    SELECT
        region, if(island_number = 1, 'new', 'returning') AS island_kind,
        (least(end_date, DATE '2025-06-30') - start_date)::INT AS duration_days,
        count(*) FILTER (end_date <= '2025-06-30') AS churned,
        count(*) FILTER (end_date IS NULL OR end_date > '2025-06-30') AS censored
    FROM ($active_islands)
    WHERE start_date <= '2025-06-30'
    GROUP BY ALL
),
risks AS (
    SELECT *, (sum(churned + censored) OVER (
        PARTITION BY region, island_kind ORDER BY duration_days DESC
    ))::BIGINT AS at_risk
    FROM exits
)
SELECT
    region, island_kind, duration_days, at_risk, churned, censored,
    product(1 - churned / at_risk) OVER curve AS survival
FROM risks
WINDOW curve AS (PARTITION BY region, island_kind ORDER BY duration_days)
