SELECT
    * EXCLUDE mean_age_hours,
    action_count / sum(action_count) OVER (PARTITION BY month, product_action) AS share,
    mean_age_hours
FROM (
    SELECT
        date_trunc('month', action_ts)::DATE AS month, product_action, marketing_channel,
        count(*) AS action_count,
        count(*) FILTER (is_order_pending) AS pending_count,
        count(DISTINCT customer_id) AS customer_count,
        avg(epoch_us(action_ts) - epoch_us(event_occurred_ts)) / 3.6e9 AS mean_age_hours
    FROM ($last_non_direct_by_action) LEFT JOIN attribution_sources USING (attribution_source_sk)
    GROUP BY ALL
)
