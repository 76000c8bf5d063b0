WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY store_name ORDER BY ts) AS pause
    FROM english_orders WHERE status = 'Cancelled' AND store_name IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTES)
        OVER (PARTITION BY store_name ORDER BY ts) AS burst
    FROM paused
)
SELECT
    store_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    count(DISTINCT order_id) AS n_orders
FROM numbered
GROUP BY store_name, burst
HAVING n_orders >= 2
