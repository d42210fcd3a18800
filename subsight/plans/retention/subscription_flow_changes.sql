WITH periods AS (
    SELECT
        grain, date_trunc(grain, flow_date)::DATE AS period_start, region,
        sum(COLUMNS('acquired|churned|net_change'))::BIGINT,
        last(active ORDER BY flow_date) AS active
    FROM (SELECT *, unnest(['month', 'week']) AS grain FROM ($daily_subscription_flows))
    GROUP BY ALL
)
SELECT
    *,
    acquired - lag(acquired) OVER series AS acquired_change,
    churned - lag(churned) OVER series AS churned_change,
    active - lag(active) OVER series AS active_change,
    100 * (active / nullif(lag(active) OVER series, 0) - 1) AS active_change_pct
FROM periods
WINDOW series AS (PARTITION BY grain, region ORDER BY period_start)
