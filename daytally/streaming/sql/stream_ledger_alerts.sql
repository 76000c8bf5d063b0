WITH exported AS (
    SELECT store, business_date, exported_at FROM postings
    UNION ALL SELECT store, business_date, exported_at FROM sales
)
SELECT
    store, business_date, ledger_total, pos_total, cents(ledger_gap)::DECIMAL(28, 2) AS gap,
    max(exported_at) AS last_exported_at
FROM ledger_day_balance JOIN exported USING (store, business_date)
WHERE gap <> 0
GROUP BY ALL
