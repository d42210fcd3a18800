SELECT
    date_trunc('week', day)::DATE AS week_start, region,
    count(DISTINCT subscription_id) AS active_subscriptions,
    count(DISTINCT customer_id) AS active_customers
FROM ($subscription_days)
GROUP BY ALL
