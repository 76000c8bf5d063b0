WITH two_sided AS (
    FROM two_way_daily_totals WHERE till_sum IS NOT NULL AND platform_sum IS NOT NULL
), centres AS (
    SELECT store, list_sort(list(gap))[(count(*) + 1) // 2] AS usual_gap
    FROM two_sided GROUP BY store HAVING count(*) >= 7
), spreads AS (
    SELECT store, usual_gap, list_sort(list(abs(gap - usual_gap)))[(count(*) + 1) // 2] AS spread
    FROM two_sided JOIN centres USING (store) GROUP BY store, usual_gap
)
SELECT store, business_date, gap, usual_gap, spread::DECIMAL(28, 4) AS usual_spread
FROM two_sided JOIN spreads USING (store)
WHERE abs(gap - usual_gap) > greatest(1, 5 * spread)
