WITH early_rows AS (SELECT * FROM status_history WHERE loaded_date <= '2025-06-15'),
earlier AS (WITH status_history AS (FROM early_rows) SELECT * FROM ($subscriber_monthly_metrics)),
pulls AS (
    SELECT 'earlier' AS pull, * FROM earlier
    UNION ALL
    SELECT 'later', * FROM ($subscriber_monthly_metrics)
)
SELECT
    month, region, measure,
    sum(if(pull = 'earlier', amount, 0))::BIGINT AS earlier_value,
    sum(if(pull = 'later', amount, 0))::BIGINT AS later_value,
    later_value - earlier_value AS drift,
    100 * drift / nullif(earlier_value, 0) AS drift_pct
FROM pulls UNPIVOT (amount FOR measure IN (opening, new_subscribers, returning_subscribers, churned, active))
WHERE month < '2025-06-01'
GROUP BY month, region, measure
