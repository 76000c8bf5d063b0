SELECT
    o.row_id AS platform_row_id, o.store, o.ts AS order_ts, o.amount,
    t.row_id AS pos_row_id, t.tender, t.employee
FROM active_spanish_orders o
JOIN tickets t ON t.store = o.store AND t.amount = o.amount
    AND date_sub('second', o.ts, t.ts) BETWEEN -300 AND 3600
QUALIFY row_number() OVER (PARTITION BY o.row_id ORDER BY t.ts, t.row_id) = 1
    AND bool_and(t.tender IS DISTINCT FROM 'PedidosYa') OVER (PARTITION BY o.row_id)
