SELECT
    store, order_id, count(*) OVER w AS n_rows, status AS latest_status,
    (sum(if(status = 'Cancelado', 0, coalesce(amount, 0))) OVER w)::DECIMAL(28, 4)
        AS counted_amount,
    if(status = 'Cancelado', 0, coalesce(amount, 0))::DECIMAL(18, 4) AS due_amount,
    (counted_amount - due_amount)::DECIMAL(28, 4) AS excess_amount
FROM spanish_orders
WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY store, order_id)
QUALIFY n_rows > 1 AND row_number() OVER (w ORDER BY exported_at DESC, row_id DESC) = 1
