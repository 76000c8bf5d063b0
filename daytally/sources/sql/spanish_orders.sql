-- The platform's Spanish export without ' Resto' in any cell, typed.
WITH cleaned AS (
    SELECT
        row_id, exported_at, amount AS amount_text, order_ts AS time_text,
        replace(COLUMNS(* EXCLUDE (row_id, exported_at)), ' Resto', '')
    FROM platform_orders_es
), pointed AS (
    SELECT *, replace(replace(amount, '.', ''), ',', '.') AS with_point FROM cleaned
)
SELECT
    * EXCLUDE (amount, order_id, order_ts, with_point),
    regexp_replace(order_id, '^(\d+)\.0$', '\1') AS order_id,
    read_amount(with_point) AS amount,
    read_time(order_ts) AS ts, ts::DATE AS business_date
FROM pointed
