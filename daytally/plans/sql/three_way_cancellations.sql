SELECT store, store_name, ts AS order_ts, order_id, amount, cancel_reason, cancel_owner
FROM mapped_orders
WHERE cancel_reason IS NOT NULL
