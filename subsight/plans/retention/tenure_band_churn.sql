SELECT
    month, region, tenure_band,
    count(*) FILTER (is_opening) AS opening,
    count(*) FILTER (is_churned) AS churned,
    churned / nullif(opening, 0) AS churn_rate
FROM ($island_months)
GROUP BY month, region, tenure_band
