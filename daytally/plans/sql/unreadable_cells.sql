SELECT source, row_id, column_name, raw_text, coalesce(fatal, false) AS fatal
FROM (
    SELECT 'pos_tickets', row_id, 'amount', amount_text, tender = 'PedidosYa'
    FROM tickets WHERE amount IS NULL
    UNION ALL SELECT 'pos_tickets', row_id, 'order_ts', time_text, false
    FROM tickets WHERE ts IS NULL
    UNION ALL SELECT 'platform_orders_es', row_id, 'amount', amount_text, true
    FROM spanish_orders WHERE amount IS NULL
    UNION ALL SELECT 'platform_orders_es', row_id, 'order_ts', time_text, false
    FROM spanish_orders WHERE ts IS NULL
    UNION ALL SELECT 'platform_orders_en', row_id, 'order_ts', order_ts,
        row_id IN (SELECT row_id FROM active_mapped_orders)
    FROM english_orders WHERE ts IS NULL
    UNION ALL SELECT 'pos_orders', row_id, 'order_ts', order_ts,
        row_id IN (SELECT row_id FROM sales)
    FROM till_orders WHERE ts IS NULL
    UNION ALL SELECT 'ledger_entries', row_id, 'entry_date', entry_date, false
    FROM ledger_lines WHERE ts IS NULL
) cells (source, row_id, column_name, raw_text, fatal)
WHERE raw_text IS NOT NULL
