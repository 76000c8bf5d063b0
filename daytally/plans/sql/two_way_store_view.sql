SELECT
    business_date, pos_employee, pos_order_id, pos_store, pos_amount, difference, platform_store,
    platform_order_id, platform_date, platform_amount, pos_time, platform_time
FROM two_way_pairs
