WITH latest_orders AS (
    FROM spanish_orders QUALIFY order_id IS NULL
        OR row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, row_id DESC) = 1
), latest_payouts AS (
    SELECT *, read_time(period_start) AS ts FROM platform_payouts QUALIFY payout_id IS NULL
        OR row_number() OVER (PARTITION BY payout_id ORDER BY exported_at DESC, row_id DESC) = 1
), due AS (
    SELECT
        restaurant_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS n_rows,
        count(DISTINCT business_date) AS n_days, sum(amount) AS amount
    FROM latest_orders WHERE status IS DISTINCT FROM 'Cancelado' GROUP BY ALL
), sent AS (
    SELECT
        restaurant_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS n_rows,
        sum(commission) AS withheld, sum(refunds) AS refunded, sum(amount) AS amount
    FROM latest_payouts GROUP BY ALL
), weeks AS (
    SELECT
        coalesce(d.restaurant_id, s.restaurant_id) AS restaurant_id,
        coalesce(d.week_start, s.week_start) AS week_start,
        coalesce(d.n_rows, 0) AS n_orders, coalesce(n_days, 0) AS n_order_days,
        coalesce(s.n_rows, 0) AS n_payouts, coalesce(d.amount, 0) AS order_total,
        coalesce(withheld, 0) AS commission, coalesce(refunded, 0) AS refunds,
        order_total - commission - refunds AS expected, coalesce(s.amount, 0) AS paid,
        paid - expected AS difference
    FROM due d FULL JOIN sent s
        ON d.restaurant_id IS NOT DISTINCT FROM s.restaurant_id
        AND d.week_start IS NOT DISTINCT FROM s.week_start
)
SELECT *, CASE
    WHEN restaurant_id IS NULL OR week_start IS NULL THEN 'unassigned'
    WHEN n_payouts = 0 THEN 'unpaid'
    WHEN n_orders = 0 THEN 'no_orders'
    WHEN difference < -0.2 THEN 'underpaid'
    WHEN difference > 1 THEN 'overpaid'
    ELSE 'settled'
END AS status
FROM weeks
