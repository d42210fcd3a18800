WITH placed AS ($placed_cross_sell_times),
pending AS ($pending_cross_sell_times)
SELECT * FROM ($placed_and_pending)
