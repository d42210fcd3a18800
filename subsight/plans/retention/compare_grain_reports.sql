WITH both_reports AS (
    SELECT 'subscription' AS side, period_start AS month, region, acquired, churned, active
    FROM ($subscription_flow_changes) WHERE grain = 'month'
    UNION ALL
    SELECT 'customer', month, region, new_subscribers + returning_subscribers, churned, active
    FROM ($subscriber_monthly_metrics)
)
SELECT
    month, region, measure,
    sum(if(side = 'subscription', amount, 0))::BIGINT AS subscription_value,
    sum(if(side = 'customer', amount, 0))::BIGINT AS customer_value,
    subscription_value - customer_value AS gap,
    100 * gap / nullif(customer_value, 0) AS gap_pct
FROM both_reports UNPIVOT (amount FOR measure IN (acquired, churned, active))
GROUP BY month, region, measure
