-- The channel graph per group of the relation journeys.
WITH modeled AS (SELECT * FROM ($sorted_journeys) WHERE set_aside IS NULL),
moves(grp, from_kind, from_channel, to_kind, to_channel, weight) AS (
    SELECT grp, 'start', NULL, 'channel', touches[1], converted + non_converted FROM modeled
    UNION ALL
    SELECT grp, 'channel', unnest(array_pop_back(touches)), 'channel', unnest(array_pop_front(touches)),
        converted + non_converted
    FROM modeled
    UNION ALL
    SELECT grp, 'channel', touches[-1], 'conversion', NULL, converted FROM modeled
    UNION ALL
    SELECT grp, 'channel', touches[-1], 'lost', NULL, non_converted FROM modeled
)
SELECT *, weight / sum(weight) OVER (PARTITION BY grp, from_kind, from_channel) AS probability
FROM (SELECT * EXCLUDE weight, sum(weight)::BIGINT AS weight FROM moves WHERE weight > 0 GROUP BY ALL)
