SELECT * EXCLUDE (strategy, lag_minutes) FROM dual_pairing WHERE strategy = 'amount'
