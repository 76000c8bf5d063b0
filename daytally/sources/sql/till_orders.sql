SELECT
    *, read_time(order_ts) AS ts, ts::DATE AS business_date,
    regexp_extract_all(comments, '^([^;\n]*);', 1)[1] AS comment_ref
FROM pos_orders
