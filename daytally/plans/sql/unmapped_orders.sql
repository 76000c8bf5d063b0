SELECT
    row_id, store_name, order_id, business_date, status, amount,
    CASE
        WHEN store_name IS NULL THEN 'no_name'
        WHEN store_name IN (SELECT store_name FROM store_registry) THEN 'no_number'
        ELSE 'unknown_name'
    END AS cause
FROM english_orders
WHERE row_id NOT IN (SELECT row_id FROM mapped_orders)
