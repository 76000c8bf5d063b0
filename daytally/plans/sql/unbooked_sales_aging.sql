WITH credits AS (
    SELECT store, sum(amount) AS credit FROM postings GROUP BY store HAVING credit > 0
)
SELECT
    row_id, store, business_date, amount,
    least(
        amount, sum(amount) OVER (PARTITION BY store ORDER BY ts, row_id) - coalesce(credit, 0)
    )::DECIMAL(18, 4) AS open_amount,
    max(business_date) OVER () - business_date AS age_days
FROM sales LEFT JOIN credits USING (store)
WHERE store IS NOT NULL AND ts IS NOT NULL AND amount > 0
QUALIFY open_amount > 0
