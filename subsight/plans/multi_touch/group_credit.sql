-- All four credits and the removal effect per group of the relation journeys.
WITH modeled AS (
    SELECT r.*, reach * converts / nullif(overall, 0) AS removal_effect
    FROM ($rule_credit) r JOIN ($chain_walks) w ON w.grp IS NOT DISTINCT FROM r.grp AND w.channel = r.channel
),
set_aside AS (
    SELECT grp, channel, sum(if(set_aside = channel, converted, 0))::DOUBLE AS total
    FROM (SELECT *, unnest(['MISSING', 'Direct']) AS channel FROM ($sorted_journeys))
    GROUP BY ALL
)
SELECT grp.*, channel AS unified_attribution_key, * EXCLUDE (grp, channel)
FROM (
    SELECT coalesce(
        sum(first_touch_conversions) OVER same * removal_effect / sum(removal_effect) OVER same, 0
    ) AS markov_conversions, *
    FROM modeled
    WINDOW same AS (PARTITION BY grp)
    UNION ALL BY NAME
    SELECT grp, channel, total AS markov_conversions, total AS first_touch_conversions,
        total AS last_touch_conversions, total AS linear_touch_conversions
    FROM set_aside
)
