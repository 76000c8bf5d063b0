WITH sides AS (
    SELECT 'pos' AS side, * FROM channel_tickets
    UNION ALL BY NAME
    SELECT 'platform' AS side, * FROM active_spanish_orders
)
SELECT side, row_id, store, business_date, order_id, ts AS order_ts, amount
FROM sides
WHERE store IS NOT NULL AND ts IS NOT NULL
QUALIFY amount IS NULL
    OR row_number() OVER (PARTITION BY store, business_date, amount, side ORDER BY ts, row_id)
    > count(*) OVER (PARTITION BY store, business_date, amount)
    - count(*) OVER (PARTITION BY store, business_date, amount, side)
