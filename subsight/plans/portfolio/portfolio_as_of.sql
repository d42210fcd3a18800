WITH anchors AS (
    SELECT o.customer_id, max(o.order_created_ts) AS anchor
    FROM shop_orders o JOIN subscription_actions a USING (customer_id)
    WHERE a.is_order_pending AND o.order_created_ts < a.action_created_ts
    GROUP BY ALL
)
SELECT h.*
FROM ($pending_edit_holdings) h LEFT JOIN anchors USING (customer_id)
WHERE h.prior_order_id IS NULL OR h.action_created_ts > anchor
