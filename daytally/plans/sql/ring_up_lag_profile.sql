WITH stores AS (
    SELECT store, list_sort(list(date_sub('minute', platform_ts, ts))) AS lags
    FROM sales_with_cited_order WHERE ts IS NOT NULL AND platform_ts IS NOT NULL GROUP BY store
)
SELECT
    store, len(lags) AS n_sales, lags[1] AS min_lag, lags[(n_sales + 1) // 2] AS median_lag,
    lags[(9 * n_sales + 9) // 10] AS p90_lag, lags[-1] AS max_lag,
    len([lag FOR lag IN lags IF lag > 30]) AS n_over_30
FROM stores
