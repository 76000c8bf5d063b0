SELECT
    r.store, o.store_name, business_date,
    count(*) FILTER (status IS DISTINCT FROM 'Cancelled') AS n_active,
    count(*) FILTER (status = 'Cancelled') AS n_cancelled,
    coalesce(sum(amount) FILTER (status IS DISTINCT FROM 'Cancelled'), 0)::DECIMAL(28, 4)
        AS platform_total
FROM english_orders o
LEFT JOIN store_registry r ON r.store_name = o.store_name AND r.store IS NOT NULL
WHERE ts IS NOT NULL
GROUP BY ALL
