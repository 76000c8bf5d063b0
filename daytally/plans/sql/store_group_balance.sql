WITH grouped AS (
    SELECT DISTINCT side, row_id, coalesce(group_store, store) AS group_store, business_date, amount
    FROM (
        SELECT 'ledger' AS side, row_id, store, business_date, amount FROM postings
        UNION ALL SELECT 'pos', row_id, store, business_date, amount FROM sales
        UNION ALL SELECT 'platform', row_id, store, business_date, amount FROM active_mapped_orders
    ) LEFT JOIN store_identity_groups USING (store)
    WHERE store IS NOT NULL AND business_date IS NOT NULL
)
SELECT
    group_store, business_date,
    count(*) FILTER (side = 'ledger') AS n_postings,
    count(*) FILTER (side = 'pos') AS n_sales,
    count(*) FILTER (side = 'platform') AS n_orders,
    (sum(coalesce(amount, 0)) FILTER (side = 'ledger'))::DECIMAL(28, 4) AS ledger_total,
    (sum(coalesce(amount, 0)) FILTER (side = 'pos'))::DECIMAL(28, 4) AS pos_total,
    (sum(coalesce(amount, 0)) FILTER (side = 'platform'))::DECIMAL(28, 4) AS platform_total,
    (coalesce(ledger_total, 0) - coalesce(pos_total, 0))::DECIMAL(28, 4) AS ledger_gap,
    (coalesce(pos_total, 0) - coalesce(platform_total, 0))::DECIMAL(28, 4) AS platform_gap,
    CASE
        WHEN n_postings = 0 THEN 'unposted'
        WHEN n_sales = 0 THEN 'no_sales'
        WHEN cents(ledger_gap) <> 0 THEN 'ledger_differs'
        WHEN platform_gap NOT BETWEEN -0.2 AND 1 THEN 'platform_differs'
        ELSE 'balanced'
    END AS status
FROM grouped
GROUP BY group_store, business_date
