WITH journeys AS ($daily_journeys)
SELECT grp.*, * EXCLUDE grp FROM ($chain_edges)
