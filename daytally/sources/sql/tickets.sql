-- Ticket lines without each file's last line, typed, with the store taken from the file name.
SELECT
    row_id, folder, file_name, tender, employee, exported_at,
    regexp_replace(file_name, '\.[^.]*$', '') AS store,
    regexp_replace(order_id, '^(\d+)\.0$', '\1') AS order_id,
    t.amount AS amount_text, read_amount(t.amount) AS amount,
    t.order_ts AS time_text, read_time(t.order_ts) AS ts, ts::DATE AS business_date
FROM pos_tickets t
QUALIFY row_id < max(row_id) OVER (PARTITION BY folder, file_name)
