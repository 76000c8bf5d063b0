SELECT
    'pos_tickets' AS source, row_id, store, order_id, ts AS order_ts, business_date, amount,
    NULL AS status, employee, NULL AS store_name, NULL AS customer
FROM channel_tickets
UNION ALL
SELECT
    'platform_orders_es', row_id, store, order_id, ts, business_date, amount,
    status, NULL, NULL, NULL
FROM active_spanish_orders
UNION ALL
SELECT
    'pos_orders', row_id, store, order_id, ts, business_date, amount,
    status, NULL, NULL, customer
FROM sales
UNION ALL
SELECT
    'platform_orders_en', row_id, store, order_id, ts, business_date, amount,
    status, NULL, store_name, NULL
FROM active_mapped_orders
