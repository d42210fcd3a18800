WITH events AS MATERIALIZED (
    SELECT * FROM ($subscription_day_changes)
    JOIN (SELECT subscription_id, min(customer_id) AS customer_id FROM status_history GROUP BY ALL)
        USING (subscription_id)
),
explained AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN EXISTS (
            FROM ($active_islands) i
            WHERE i.customer_id = e.customer_id AND e.day = if(flow = 'acquired', i.start_date, i.end_date)
        ) THEN 'customer_flow'
        WHEN EXISTS (
            FROM events o WHERE o.customer_id = e.customer_id AND o.day = e.day AND o.flow <> e.flow
        ) THEN 'swap'
        ELSE 'concurrent'
    END AS cause
    FROM events e
)
SELECT date_trunc('month', day)::DATE AS month, region, flow, cause, count(*) AS event_count
FROM explained
GROUP BY ALL
