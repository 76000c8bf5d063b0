SELECT
    s.business_date AS summary_business_date, s.store AS summary_store,
    s.ledger_amount AS summary_ledger_amount, s.platform_date AS summary_platform_date,
    s.platform_store AS summary_platform_store, s.platform_total AS summary_platform_total,
    s.explained_difference AS summary_explained_difference, s.residual AS summary_residual, p.*
FROM three_way_summary s
FULL JOIN sequence_pairs p ON p.store = s.store AND p.business_date = s.business_date
