WITH sold AS (
    SELECT store, comment_ref AS order_ref, count(*) AS n, sum(coalesce(amount, 0)) AS total
    FROM sales WHERE store IS NOT NULL AND comment_ref IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT store, order_id AS order_ref, count(*) AS n, sum(coalesce(amount, 0)) AS total
    FROM active_mapped_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT
    store, order_ref, coalesce(s.n, 0) AS n_sales, coalesce(o.n, 0) AS n_orders,
    s.total::DECIMAL(28, 4) AS pos_total, o.total::DECIMAL(28, 4) AS platform_total,
    (coalesce(s.total, 0) - coalesce(o.total, 0))::DECIMAL(28, 4) AS difference,
    CASE
        WHEN o.n IS NULL THEN 'pos_only'
        WHEN s.n IS NULL THEN 'platform_only'
        WHEN s.n > 1 OR o.n > 1 THEN 'repeated'
        WHEN difference NOT BETWEEN -0.2 AND 1 THEN 'amount_differs'
        ELSE 'matched'
    END AS outcome
FROM sold s FULL JOIN ordered o USING (store, order_ref)
