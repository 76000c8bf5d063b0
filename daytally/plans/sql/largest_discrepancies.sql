SELECT
    business_date,
    row_number() OVER (PARTITION BY business_date ORDER BY abs(difference) DESC, store, seq)
        AS place,
    store, seq, t.order_id AS pos_order_id, o.order_id AS platform_order_id, difference, verdict
FROM ticket_order_pairs
WHERE seq IS NOT NULL AND verdict <> 'NA'
QUALIFY place <= 20
