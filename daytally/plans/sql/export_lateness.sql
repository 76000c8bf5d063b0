WITH dated AS (
    SELECT 'pos_tickets' AS source, exported_at, business_date FROM tickets
    UNION ALL SELECT 'platform_orders_es', exported_at, business_date FROM spanish_orders
    UNION ALL SELECT 'platform_orders_en', exported_at, business_date FROM english_orders
    UNION ALL SELECT 'pos_orders', exported_at, business_date FROM till_orders
    UNION ALL SELECT 'ledger_entries', exported_at, business_date FROM ledger_lines
), counted AS (
    SELECT source, exported_at::DATE - business_date AS delay_days, count(*) AS n_rows
    FROM dated WHERE business_date IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    sum(n_rows) OVER (PARTITION BY source ORDER BY delay_days)
        / sum(n_rows) OVER (PARTITION BY source) AS share_arrived
FROM counted
