WITH dated AS (
    SELECT *, strftime(business_date, '%Y-%m') AS month
    FROM ticket_order_pairs WHERE seq IS NOT NULL
)
SELECT
    CASE WHEN store IS NULL THEN 'all' WHEN month IS NULL THEN 'store' ELSE 'store_month' END
        AS level,
    store, month, count(*) AS n_rows,
    count(*) FILTER (o.row_id IS NULL) AS n_pos_only,
    count(*) FILTER (t.row_id IS NULL) AS n_platform_only,
    count(*) FILTER (difference > 1) AS n_faltante,
    coalesce(sum(difference) FILTER (difference > 1), 0)::DECIMAL(28, 4) AS faltante_total,
    count(*) FILTER (difference < -0.2) AS n_sobrante,
    coalesce(sum(difference) FILTER (difference < -0.2), 0)::DECIMAL(28, 4) AS sobrante_total,
    coalesce(sum(difference), 0)::DECIMAL(28, 4) AS net_difference
FROM dated
GROUP BY ROLLUP (store, month)
