WITH carried AS (
    SELECT
        store, business_date, ledger_gap AS day_gap,
        (sum(ledger_gap) OVER (PARTITION BY store ORDER BY business_date))::DECIMAL(28, 4)
            AS running_gap,
        (sum(ledger_gap) OVER (
            PARTITION BY store ORDER BY business_date RANGE INTERVAL 6 DAYS PRECEDING
        ))::DECIMAL(28, 4) AS week_gap
    FROM ledger_day_balance WHERE n_postings + n_sales > 0
)
SELECT *, max(if(abs(running_gap) < 1, business_date, NULL))
    OVER (PARTITION BY store ORDER BY business_date) AS last_clear_date
FROM carried
