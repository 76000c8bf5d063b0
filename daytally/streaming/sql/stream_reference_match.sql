SELECT
    s.row_id AS pos_row_id, s.store, s.comment_ref, o.row_id AS platform_row_id,
    o.status AS platform_status, date_sub('second', o.ts, s.ts) AS lag_seconds
FROM sales s
LEFT JOIN english_orders o
    ON o.order_id = s.comment_ref AND date_sub('second', o.ts, s.ts) BETWEEN -300 AND 3600
WHERE s.ts IS NOT NULL AND s.comment_ref IS NOT NULL
