SELECT
    store, business_date, seq, lag_minutes,
    * EXCLUDE (strategy, store, business_date, seq, whole_difference, lag_minutes)
FROM dual_pairing
WHERE strategy = 'sequence'
