WITH till AS (
    SELECT store, business_date, sum(coalesce(amount, 0)) AS total
    FROM channel_tickets WHERE exported_at < TIMESTAMP '2024-03-05' GROUP BY ALL
), platform AS (
    SELECT store, business_date, sum(coalesce(amount, 0)) AS total
    FROM active_spanish_orders WHERE exported_at < TIMESTAMP '2024-03-05' GROUP BY ALL
), published AS (
    SELECT
        store, business_date, cents(till.total)::DECIMAL(28, 2) AS old_pos_total,
        cents(platform.total)::DECIMAL(28, 2) AS old_platform_total
    FROM till LEFT JOIN platform USING (store, business_date)
)
SELECT
    store, business_date, if(old_pos_total IS NULL, 'inserted', 'restated') AS action,
    old_pos_total, old_platform_total, pos_total, platform_total
FROM two_way_summary LEFT JOIN published USING (store, business_date)
WHERE pos_total IS DISTINCT FROM old_pos_total OR platform_total IS DISTINCT FROM old_platform_total
