WITH sides AS (
    SELECT 'pos' AS side, * FROM sales
    UNION ALL BY NAME
    SELECT 'platform' AS side, * FROM active_mapped_orders
), ranked AS (
    SELECT *, 'amount' AS strategy, row_number() OVER (
        PARTITION BY side, store, business_date ORDER BY amount DESC NULLS LAST, row_id
    ) AS place
    FROM sides
    UNION ALL
    SELECT *, 'sequence', row_number() OVER (
        PARTITION BY side, store, business_date
        ORDER BY
            if(regexp_full_match(order_id, '\d{1,38}'), lpad(order_id, 38, '0'), NULL) NULLS LAST,
            order_id NULLS LAST, ts, row_id
    )
    FROM sides
), numbered AS (
    SELECT *, if(store IS NULL OR business_date IS NULL, NULL, place) AS seq FROM ranked
)
SELECT
    strategy, store, business_date, seq,
    if(s.side IS NULL OR o.side IS NULL, 0, trunc(s.amount - o.amount))::BIGINT AS whole_difference,
    s.comment_ref, coalesce(s.comment_ref = o.order_id, false) AS ref_matches,
    EXISTS (FROM three_way_cancellations c WHERE c.order_id = o.order_id) AS is_cancelled,
    s.store AS pos_store, s.ts AS pos_ts, s.business_date AS pos_date,
    strftime(s.ts, '%H:%M:%S') AS pos_time, s.order_type AS pos_type, s.status AS pos_status,
    s.order_id AS pos_order_id, s.customer AS pos_customer, s.phone AS pos_phone,
    s.amount AS pos_amount, s.comments AS pos_comments, s.seq AS pos_seq,
    s.store || '-' || s.business_date || '-' || s.seq AS pos_key,
    o.store AS platform_store, o.store_name AS platform_store_name, o.ts AS platform_ts,
    o.business_date AS platform_date, strftime(o.ts, '%H:%M:%S') AS platform_time,
    o.order_id AS platform_order_id, o.amount AS platform_amount, o.seq AS platform_seq,
    o.store || '-' || o.business_date || '-' || o.seq AS platform_key,
    (coalesce(s.amount, 0) - coalesce(o.amount, 0))::DECIMAL(18, 4) AS difference,
    coalesce(date_sub('minute', o.ts, s.ts), 0) AS lag_minutes
FROM (FROM numbered WHERE side = 'pos') s
FULL JOIN (FROM numbered WHERE side = 'platform') o USING (strategy, store, business_date, seq)
