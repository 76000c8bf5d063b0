SELECT
    store, business_date, count(t.row_id) AS n_tickets, count(o.row_id) AS n_orders,
    till_sum::DECIMAL(28, 4) AS pos_total, platform_sum::DECIMAL(28, 4) AS platform_total, gap,
    CASE WHEN gap < -0.2 THEN 'SOBRANTE' WHEN gap > 1 THEN 'FALTANTE' ELSE 'NA' END AS verdict
FROM two_way_daily_totals JOIN ticket_order_pairs USING (store, business_date)
GROUP BY store, business_date, till_sum, platform_sum, gap
