-- The relation journeys, with the touches to model or else the label it is set aside under.
SELECT
    *,
    [t FOR t IN string_split(path, ' > ') IF t <> 'Direct'] AS touches,
    CASE
        WHEN path IS NULL OR path IN ('', 'None') OR contains(path, 'MISSING') THEN 'MISSING'
        WHEN len(touches) = 0 THEN 'Direct'
    END AS set_aside
FROM journeys
