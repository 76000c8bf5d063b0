SELECT sheet, n_rows, coalesce(total, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'summary', count(*), sum(explained_difference) FROM two_way_summary
    UNION ALL SELECT 'store_view', count(*), sum(difference) FROM two_way_store_view
    UNION ALL SELECT 'cancellations', count(*), sum(amount) FROM two_way_cancellations
) sheets (sheet, n_rows, total)
