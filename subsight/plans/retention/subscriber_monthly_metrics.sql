SELECT
    month, region, opening, new_subscribers, returning_subscribers, churned,
    new_subscribers + returning_subscribers - churned AS net_change,
    active,
    churned / nullif(opening, 0) AS churn_rate,
    is_validated_month
FROM (
    SELECT
        month, region, is_validated_month,
        count(*) FILTER (is_opening) AS opening,
        count(*) FILTER (is_new) AS new_subscribers,
        count(*) FILTER (is_returning) AS returning_subscribers,
        count(*) FILTER (is_churned) AS churned,
        count(*) FILTER (is_active) AS active
    FROM ($island_months)
    GROUP BY ALL
)
