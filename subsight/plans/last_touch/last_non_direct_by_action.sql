SELECT * EXCLUDE (is_marketing, place) FROM ($action_candidates) WHERE place = 1
