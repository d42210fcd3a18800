SELECT first_order_id AS order_id, customer_id, start_date AS order_date, gap_days
FROM ($engagement_periods)
WHERE is_winback
