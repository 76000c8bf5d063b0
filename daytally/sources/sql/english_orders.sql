SELECT *, read_time(order_ts) AS ts, ts::DATE AS business_date FROM platform_orders_en
