SELECT sheet, n_rows, coalesce(total, 0)::DECIMAL(28, 4) AS control_total, lags::BIGINT AS lag_total
FROM (
    SELECT 'summary', count(*), sum(residual::DECIMAL(28, 4)), NULL FROM three_way_summary
    UNION ALL SELECT 'drilldown', count(*), sum(difference), coalesce(sum(lag_minutes), 0)
    FROM summary_drilldown
    UNION ALL SELECT 'cancellations', count(*), sum(amount), NULL FROM three_way_cancellations
) sheets (sheet, n_rows, total, lags)
