SELECT
    store, business_date, seq, t.row_id AS pos_row_id, o.row_id AS platform_row_id,
    difference, verdict
FROM ticket_order_pairs
WHERE seq IS NOT NULL
