-- Credit is conserved, so a month's Markov credit must come to its number of conversions.
SELECT
    month, mta_order_type,
    coalesce(conversions, 0)::DOUBLE AS markov_conversions,
    coalesce(counts.raw_orders, 0) AS raw_orders,
    markov_conversions - coalesce(counts.raw_orders, 0) AS diff,
    round_even(10000 * diff / counts.raw_orders, 0) / 100 AS pct_diff
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month, mta_order_type, sum(converted) AS conversions
    FROM ($path_counts) WHERE region = 'NA' GROUP BY ALL
)
FULL JOIN ($monthly_order_counts) counts USING (month, mta_order_type)
