WITH sides AS (
    SELECT 'pos' AS side, * FROM sales
    UNION ALL BY NAME
    SELECT 'platform' AS side, * FROM active_mapped_orders
), numbered AS (
    SELECT
        store, business_date,
        row_number() OVER (PARTITION BY store, business_date ORDER BY ts, side, row_id) AS seq,
        side, row_id, order_id, ts AS order_ts, amount
    FROM sides WHERE store IS NOT NULL AND ts IS NOT NULL
)
SELECT *, (
    sum(coalesce(if(side = 'pos', amount, -amount), 0))
    OVER (PARTITION BY store, business_date ORDER BY seq)
)::DECIMAL(28, 4) AS running_gap
FROM numbered
