WITH placed AS ($placed_transition_times),
pending AS ($pending_transition_times)
SELECT * FROM ($placed_and_pending)
