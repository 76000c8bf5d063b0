WITH platform AS (
    SELECT store, business_date, sum(coalesce(amount, 0)) AS total
    FROM active_mapped_orders GROUP BY ALL
), explained AS (
    SELECT store, business_date, sum(difference) AS total FROM three_way_pairs GROUP BY ALL
)
SELECT
    l.*, p.business_date AS platform_date, p.store AS platform_store,
    p.total::DECIMAL(28, 4) AS platform_total, e.total::DECIMAL(28, 4) AS explained_difference,
    cents(l.ledger_amount - p.total - e.total)::DECIMAL(28, 2) AS residual
FROM ledger_postings l
LEFT JOIN platform p ON p.store = l.store AND p.business_date = l.business_date
LEFT JOIN explained e ON e.store = l.store AND e.business_date = l.business_date
