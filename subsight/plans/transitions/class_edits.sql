-- Each tagged edit once per product class, with its verb for that class.
SELECT *, replace(tag, '_action', '') AS class
FROM ($tag_actions) UNPIVOT INCLUDE NULLS (verb FOR tag IN (original_action, flavor_action, b_action))
