SELECT sheet, n_rows, coalesce(total, 0)::DECIMAL(28, 4) AS control_total
FROM (
    SELECT 'summary', count(*), sum(residual::DECIMAL(28, 4)) FROM three_way_summary
    UNION ALL SELECT 'pairs', count(*), sum(difference) FROM three_way_pairs
    UNION ALL SELECT 'store_view', count(*), sum(pos_amount) FROM three_way_store_view
    UNION ALL SELECT 'cancellations', count(*), sum(amount) FROM three_way_cancellations
) sheets (sheet, n_rows, total)
