SELECT
    row_number() OVER (ORDER BY store, business_date, difference, seq) AS line_no,
    store, business_date,
    row_number() OVER (PARTITION BY store, business_date ORDER BY difference, seq) AS day_line_no,
    seq, pos_order_id, platform_order_id, difference
FROM sequence_pairs
WHERE seq IS NOT NULL
