WITH counts AS (
    SELECT month, region, measure, amount FROM ($subscriber_monthly_metrics)
    UNPIVOT (amount FOR measure IN (opening, new_subscribers, returning_subscribers, churned, active))
),
shifted AS (
    SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month)
    FROM counts WHERE month <= '2024-06-01'
)
SELECT
    coalesce(c.month, s.month) AS month,
    coalesce(c.region, s.region) AS region,
    coalesce(c.measure, s.measure) AS measure,
    coalesce(c.amount, 0) AS value,
    coalesce(s.amount, 0) AS prior_year_value,
    value - prior_year_value AS change,
    100 * change / nullif(prior_year_value, 0) AS change_pct
FROM counts c
FULL JOIN shifted s ON s.month = c.month AND s.measure = c.measure AND s.region IS NOT DISTINCT FROM c.region
