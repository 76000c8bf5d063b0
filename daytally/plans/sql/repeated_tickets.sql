SELECT
    min(row_id) AS first_row_id, store, order_id, ts AS order_ts, tender, amount,
    count(*) AS n_copies, count(DISTINCT (folder, file_name)) AS n_files,
    coalesce(sum(amount) - amount, 0)::DECIMAL(28, 4) AS excess_amount
FROM tickets
WHERE order_id IS NOT NULL AND ts IS NOT NULL
GROUP BY store, order_id, ts, tender, amount
HAVING count(*) > 1
