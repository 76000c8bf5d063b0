SELECT
    t.row_id AS pos_row_id, t.store, t.ts AS pos_ts, t.amount AS pos_amount,
    o.row_id AS platform_row_id, o.order_id AS platform_order_id,
    date_sub('second', o.ts, t.ts) AS lag_seconds,
    if(o.row_id IS NULL, NULL, coalesce(t.amount, 0) - coalesce(o.amount, 0))::DECIMAL(18, 4)
        AS difference
FROM channel_tickets t
LEFT JOIN active_spanish_orders o
    ON o.store = t.store AND o.ts BETWEEN t.ts - INTERVAL 60 MINUTES AND t.ts
QUALIFY row_number() OVER (PARTITION BY t.row_id ORDER BY o.ts DESC, o.row_id DESC) = 1
