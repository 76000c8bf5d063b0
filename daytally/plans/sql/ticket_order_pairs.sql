-- Unrounded two-way pairs; t is the ticket and o the order.
WITH till AS (
    SELECT *, CASE WHEN store IS NOT NULL AND business_date IS NOT NULL THEN row_number() OVER (
        PARTITION BY store, business_date ORDER BY amount DESC NULLS LAST, row_id
    ) END AS seq
    FROM channel_tickets
), platform AS (
    SELECT *, CASE WHEN store IS NOT NULL AND business_date IS NOT NULL THEN row_number() OVER (
        PARTITION BY store, business_date ORDER BY amount DESC NULLS LAST, row_id
    ) END AS seq
    FROM active_spanish_orders
)
SELECT
    coalesce(t.store, o.store) AS store,
    coalesce(t.business_date, o.business_date) AS business_date,
    coalesce(t.seq, o.seq) AS seq,
    t, o,
    (coalesce(t.amount, 0) - coalesce(o.amount, 0))::DECIMAL(18, 4) AS difference,
    CASE WHEN difference < -0.2 THEN 'SOBRANTE' WHEN difference > 1 THEN 'FALTANTE' ELSE 'NA' END
        AS verdict
FROM till t
FULL JOIN platform o ON t.store = o.store AND t.business_date = o.business_date AND t.seq = o.seq
