-- Per group and channel of the relation journeys, the outcomes of a walk through the chain.
-- State 0 is the start, -1 the conversion, and channels count from 1. After step k, mass(i, j) is the
-- total probability of all walks from i to j that pass only through channels up to k in between.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY grp) AS chain FROM ($chain_edges)
),
states AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY chain ORDER BY channel) AS state,
        count(*) OVER (PARTITION BY chain) AS n
    FROM (SELECT DISTINCT grp, chain, from_channel AS channel FROM edges WHERE from_kind = 'channel')
),
closure(chain, n, k, i, j, mass) AS (
    SELECT e.chain, coalesce(a.n, b.n), 0, coalesce(a.state, 0), coalesce(b.state, -1), probability
    FROM edges e
    LEFT JOIN states a ON a.chain = e.chain AND a.channel = e.from_channel
    LEFT JOIN states b ON b.chain = e.chain AND b.channel = e.to_channel
    WHERE to_kind <> 'lost'
    UNION ALL
    SELECT chain, n, k + 1, i, j, sum(mass)
    FROM (
        SELECT * FROM closure
        UNION ALL
        SELECT a.chain, a.n, a.k, a.i, b.j, a.mass * b.mass / (1 - coalesce(back.mass, 0))
        FROM closure a
        JOIN closure b ON b.chain = a.chain AND b.i = a.j
        LEFT JOIN closure back ON back.chain = a.chain AND back.i = a.j AND back.j = a.j
        WHERE a.j = a.k + 1
    )
    WHERE k < n
    GROUP BY chain, n, k, i, j
),
walks AS MATERIALIZED (SELECT * FROM closure WHERE k = n),
leaving AS (
    SELECT
        chain, i,
        1 + sum(if(j = i, mass, 0)) AS own_visits,
        sum(if(j = -1, mass, 0)) AS converts,
        1 + sum(if(j > 0, mass, 0)) AS touches
    FROM walks GROUP BY ALL
)
SELECT
    s.grp, s.channel, entering.mass / own.own_visits AS reach, own.converts, own.touches,
    origin.converts AS overall
FROM states s
JOIN walks entering ON entering.chain = s.chain AND entering.i = 0 AND entering.j = s.state
JOIN leaving origin ON origin.chain = s.chain AND origin.i = 0
JOIN (
    SELECT chain, state, coalesce(own_visits, 1) AS own_visits, coalesce(converts, 0) AS converts,
        coalesce(touches, 1) AS touches
    FROM states LEFT JOIN (SELECT *, i AS state FROM leaving) USING (chain, state)
) own ON own.chain = s.chain AND own.state = s.state
