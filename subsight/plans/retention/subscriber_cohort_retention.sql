WITH members AS (
    SELECT
        customer_id, region, date_trunc('month', start_date)::DATE AS cohort_month,
        unnest(generate_series(0, date_diff('month', start_date, DATE '2025-06-30')))::INT AS months_since
    FROM ($active_islands)
    WHERE island_number = 1
)
SELECT
    cohort_month, c.region, months_since,
    count(*) AS cohort_size,
    count(m.customer_id) AS active_customers,
    count(*) FILTER (m.island_number = 1) AS never_churned,
    count(m.customer_id) / count(*) AS retention_rate
FROM members c
LEFT JOIN ($island_months) m
    ON m.customer_id = c.customer_id AND m.is_active AND m.month = cohort_month + to_months(months_since)
GROUP BY ALL
