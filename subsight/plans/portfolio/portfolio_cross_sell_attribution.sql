WITH moves AS (
    SELECT
        customer_id, order_id, is_order_pending, order_created_ts, prior_order_id,
        prior_order_created_ts, product_action, action_ts
    FROM ($portfolio_cross_sell) UNPIVOT INCLUDE NULLS ((raised, action_ts) FOR product_action IN (
        (is_a_crossell_otp, a_crossell_otp_ts) AS a_crossell_otp,
        (is_a_crossell_sub, a_crossell_sub_ts) AS a_crossell_sub,
        (is_b_crossell_otp, b_crossell_otp_ts) AS b_crossell_otp,
        (is_b_crossell_sub, b_crossell_sub_ts) AS b_crossell_sub
    ))
    WHERE raised
)
SELECT * EXCLUDE is_marketing
FROM moves JOIN ($linked_touches) USING (customer_id)
WHERE event_occurred_ts > prior_order_created_ts AND event_occurred_ts <= action_ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, order_id, is_order_pending, prior_order_id, product_action
    ORDER BY is_marketing DESC, event_occurred_ts DESC, attribution_source_sk, person_id,
        event_occurred_date
)
