SELECT
    *,
    markov_conversions / nullif(sum(first_touch_conversions) OVER same, 0) AS markov_share,
    last_touch_conversions / nullif(sum(first_touch_conversions) OVER same, 0) AS last_touch_share,
    markov_conversions / nullif(last_touch_conversions, 0) AS markov_to_last_touch
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS month, mta_order_type, unified_attribution_key,
        sum(COLUMNS('_conversions'))
    FROM ($daily_attribution)
    GROUP BY ALL
)
WINDOW same AS (PARTITION BY month, mta_order_type)
