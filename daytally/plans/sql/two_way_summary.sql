SELECT
    store, business_date,
    cents(till_sum)::DECIMAL(28, 2) AS pos_total,
    if(platform_sum IS NULL, NULL, store) AS platform_store,
    if(platform_sum IS NULL, NULL, business_date) AS platform_date,
    cents(platform_sum)::DECIMAL(28, 2) AS platform_total,
    NULL::DECIMAL(28, 2) AS discount_difference,
    cents(gap)::DECIMAL(28, 2) AS explained_difference,
    cents(till_sum - platform_sum - gap)::DECIMAL(28, 2) AS residual
FROM two_way_daily_totals
WHERE till_sum IS NOT NULL
