WITH paid AS (
    SELECT *, row_number() OVER (PARTITION BY store ORDER BY ts, row_id) AS place
    FROM channel_tickets WHERE ts IS NOT NULL AND amount > 0
)
SELECT
    a.store, a.row_id AS first_row_id, b.row_id AS second_row_id, a.amount AS first_amount,
    b.amount AS second_amount, o.row_id AS platform_row_id, o.order_id AS platform_order_id
FROM paid a
JOIN paid b ON b.store = a.store AND b.place = a.place + 1 AND date_sub('second', a.ts, b.ts) <= 120
JOIN active_spanish_orders o ON o.store = a.store AND o.amount = a.amount + b.amount
    AND date_sub('second', o.ts, a.ts) BETWEEN -300 AND 3600
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY o.ts DESC, o.row_id DESC) = 1
