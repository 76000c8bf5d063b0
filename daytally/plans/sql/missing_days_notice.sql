SELECT
    store, if(till_sum IS NULL, 'pos', 'platform') AS missing_side, count(*) AS n_days,
    string_agg(business_date::VARCHAR, chr(10) ORDER BY business_date) AS days
FROM two_way_daily_totals
WHERE till_sum IS NULL OR platform_sum IS NULL
GROUP BY store, missing_side
