-- First-touch, last-touch and linear credit per group of the relation journeys.
SELECT
    grp, channel,
    sum(if(place = 1, converted, 0))::DOUBLE AS first_touch_conversions,
    sum(if(place = length, converted, 0))::DOUBLE AS last_touch_conversions,
    sum(converted / length) AS linear_touch_conversions
FROM (
    SELECT
        grp, converted, len(touches) AS length,
        unnest(touches) AS channel, generate_subscripts(touches, 1) AS place
    FROM ($sorted_journeys)
    WHERE set_aside IS NULL
)
GROUP BY ALL
