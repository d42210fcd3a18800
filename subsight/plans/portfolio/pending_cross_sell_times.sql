WITH as_of AS ($portfolio_as_of)
SELECT * FROM ($pending_cross_sell_columns)
