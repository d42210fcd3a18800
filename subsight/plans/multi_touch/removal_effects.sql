WITH journeys AS ($daily_journeys)
SELECT
    grp.*, channel AS unified_attribution_key, overall AS conversion_probability,
    reach * converts / nullif(overall, 0) AS removal_effect
FROM ($chain_walks)
