SELECT
    store, business_date,
    sum(coalesce(t.amount, 0)) FILTER (t.row_id IS NOT NULL) AS till_sum,
    sum(coalesce(o.amount, 0)) FILTER (o.row_id IS NOT NULL) AS platform_sum,
    sum(difference)::DECIMAL(28, 4) AS gap
FROM ticket_order_pairs
WHERE seq IS NOT NULL
GROUP BY store, business_date
