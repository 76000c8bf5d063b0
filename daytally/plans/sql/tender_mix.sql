WITH classified AS (
    SELECT *, CASE
        WHEN tender IN ('PedidosYa', 'Efectivo', 'Tarjeta') THEN tender
        WHEN translate(tender, 'PEDIOSYA ', 'pediosya') = 'pedidosya' THEN 'near'
        ELSE 'other'
    END AS kind
    FROM tickets WHERE ts IS NOT NULL
)
SELECT
    store, business_date, count(*) AS n_tickets,
    coalesce(sum(amount) FILTER (kind = 'PedidosYa'), 0)::DECIMAL(28, 4) AS channel_total,
    coalesce(sum(amount) FILTER (kind = 'near'), 0)::DECIMAL(28, 4) AS near_channel_total,
    coalesce(sum(amount) FILTER (kind = 'Efectivo'), 0)::DECIMAL(28, 4) AS cash_total,
    coalesce(sum(amount) FILTER (kind = 'Tarjeta'), 0)::DECIMAL(28, 4) AS card_total,
    coalesce(sum(amount) FILTER (kind = 'other'), 0)::DECIMAL(28, 4) AS other_total
FROM classified
GROUP BY store, business_date
