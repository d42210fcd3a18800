-- The days on which a subscription is active in a region but was not the day before, or the reverse.
WITH today AS (SELECT subscription_id, region, day FROM ($subscription_days) WHERE region IS NOT NULL),
yesterday AS (SELECT subscription_id, region, day + 1 AS day FROM today WHERE day < '2025-06-30')
SELECT *, 'acquired' AS flow FROM (FROM today EXCEPT FROM yesterday)
UNION ALL
SELECT *, 'churned' AS flow FROM (FROM yesterday EXCEPT FROM today)
