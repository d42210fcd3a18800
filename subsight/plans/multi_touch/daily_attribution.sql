WITH journeys AS MATERIALIZED ($daily_journeys)
SELECT * FROM ($group_credit)
