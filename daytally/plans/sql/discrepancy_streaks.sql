WITH alarms AS (
    SELECT *, if(gap > 1, 'FALTANTE', 'SOBRANTE') AS verdict
    FROM two_way_daily_totals WHERE gap NOT BETWEEN -0.2 AND 1
), starts AS (
    SELECT store, business_date AS first_date FROM alarms a
    WHERE NOT EXISTS (
        FROM alarms b WHERE b.store = a.store AND b.verdict = a.verdict
            AND b.business_date = a.business_date - 1
    )
)
SELECT
    a.store, verdict, first_date, max(business_date) AS last_date, count(*) AS n_days,
    sum(gap)::DECIMAL(28, 4) AS gap_total
FROM alarms a ASOF JOIN starts s ON s.store = a.store AND s.first_date <= a.business_date
GROUP BY ALL
HAVING count(*) >= 3
