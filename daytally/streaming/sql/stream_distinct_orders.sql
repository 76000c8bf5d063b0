SELECT DISTINCT order_id, store, ts AS order_ts, status, amount
FROM spanish_orders
WHERE order_id IS NOT NULL
