WITH sold AS (
    SELECT store, business_date, sum(coalesce(amount, 0)) AS total FROM sales GROUP BY ALL
), judged AS (
    SELECT row_id, store, business_date, amount AS ledger_amount, CASE
        WHEN coalesce(store, '') = '' OR business_date IS NULL OR amount IS NULL THEN 'incomplete'
        WHEN NOT EXISTS (FROM store_registry r WHERE r.store = p.store) THEN 'unknown_store'
        WHEN EXISTS (
            FROM postings q WHERE q.store = p.store AND q.business_date = p.business_date
                AND q.amount = p.amount AND q.row_id < p.row_id
        ) THEN 'duplicate'
        WHEN amount < 0 AND EXISTS (
            FROM postings q WHERE q.store = p.store AND q.business_date = p.business_date
                AND q.amount = -p.amount
        ) THEN 'reversal'
        WHEN EXISTS (
            FROM sold s WHERE s.store = p.store AND s.business_date = p.business_date - 1
                AND cents(s.total) = p.amount
        ) AND NOT EXISTS (
            FROM sold s WHERE s.store = p.store AND s.business_date = p.business_date
                AND cents(s.total) = p.amount
        ) THEN 'previous_day'
    END AS problem
    FROM postings p
)
SELECT * FROM judged WHERE problem IS NOT NULL
