SELECT
    order_id, row_id, store_name, ts AS order_ts, status, amount, cancel_reason, cancel_owner,
    exported_at, min(exported_at) OVER (PARTITION BY order_id) AS first_exported_at
FROM english_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, row_id DESC) = 1
