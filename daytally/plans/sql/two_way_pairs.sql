SELECT
    store, business_date, seq,
    t.seq AS pos_seq, t.store || '-' || t.business_date || '-' || t.seq AS pos_key,
    t.store AS pos_store, t.employee AS pos_employee, t.ts AS pos_ts,
    t.business_date AS pos_date, strftime(t.ts, '%H:%M:%S') AS pos_time,
    t.order_id AS pos_order_id, coalesce(cents(t.amount), 0)::DECIMAL(18, 2) AS pos_amount,
    o.seq AS platform_seq, o.store || '-' || o.business_date || '-' || o.seq AS platform_key,
    o.store AS platform_store, o.status AS platform_status, o.ts AS platform_ts,
    o.business_date AS platform_date, strftime(o.ts, '%H:%M:%S') AS platform_time,
    o.order_id AS platform_order_id,
    coalesce(cents(o.amount), 0)::DECIMAL(18, 2) AS platform_amount,
    cents(difference)::DECIMAL(18, 2) AS difference, verdict
FROM ticket_order_pairs
