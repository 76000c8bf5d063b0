SELECT
    store, business_date, pos_order_id, pos_type, pos_status, pos_customer, pos_phone, pos_amount,
    difference, platform_amount, platform_date, platform_store_name, platform_store,
    platform_order_id, pos_comments
FROM three_way_pairs
