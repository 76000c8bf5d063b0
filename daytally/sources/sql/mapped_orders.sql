SELECT o.*, r.store
FROM english_orders o
JOIN store_registry r ON r.store_name = o.store_name AND r.store IS NOT NULL
