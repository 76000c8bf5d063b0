SELECT
    store, platform_date, business_date AS pos_date, count(*) AS n_sales,
    sum(coalesce(amount, 0))::DECIMAL(28, 4) AS pos_total,
    max(abs(date_sub('second', platform_ts, ts))) AS max_gap_seconds
FROM sales_with_cited_order
WHERE platform_date <> business_date
GROUP BY ALL
