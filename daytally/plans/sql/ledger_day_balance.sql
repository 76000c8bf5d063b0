WITH booked AS (
    SELECT store, business_date, count(*) AS n, sum(coalesce(amount, 0))::DECIMAL(28, 4) AS total
    FROM postings GROUP BY ALL
), sold AS (
    SELECT store, business_date, count(*) AS n, sum(coalesce(amount, 0))::DECIMAL(28, 4) AS total
    FROM sales GROUP BY ALL
), ordered AS (
    SELECT store, business_date, count(*) AS n, sum(coalesce(amount, 0))::DECIMAL(28, 4) AS total
    FROM active_mapped_orders GROUP BY ALL
)
SELECT
    store, business_date,
    coalesce(b.n, 0) AS n_postings, coalesce(s.n, 0) AS n_sales, coalesce(o.n, 0) AS n_orders,
    b.total AS ledger_total, s.total AS pos_total, o.total AS platform_total,
    (coalesce(b.total, 0) - coalesce(s.total, 0))::DECIMAL(28, 4) AS ledger_gap,
    (coalesce(s.total, 0) - coalesce(o.total, 0))::DECIMAL(28, 4) AS platform_gap,
    CASE
        WHEN b.n IS NULL THEN 'unposted'
        WHEN s.n IS NULL THEN 'no_sales'
        WHEN cents(ledger_gap) <> 0 THEN 'ledger_differs'
        WHEN platform_gap NOT BETWEEN -0.2 AND 1 THEN 'platform_differs'
        ELSE 'balanced'
    END AS status
FROM booked b
FULL JOIN sold s USING (store, business_date)
FULL JOIN ordered o USING (store, business_date)
WHERE store IS NOT NULL AND business_date IS NOT NULL
