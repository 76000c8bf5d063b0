WITH exports AS (
    FROM spanish_orders WHERE order_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, exported_at)
), changes AS (
    FROM exports
    WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)
    QUALIFY row_number() OVER w = 1
        OR status IS DISTINCT FROM lag(status) OVER w OR amount IS DISTINCT FROM lag(amount) OVER w
)
SELECT
    order_id, row_number() OVER w AS version, status, amount,
    exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)
