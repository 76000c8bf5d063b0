WITH employees AS (
    SELECT
        store, t.employee AS employee, count(*) AS n_tickets,
        count(*) FILTER (difference > 1) AS n_faltante,
        (sum(difference) FILTER (difference > 1))::DECIMAL(28, 4) AS faltante_total
    FROM ticket_order_pairs WHERE seq IS NOT NULL AND t.employee IS NOT NULL GROUP BY ALL
)
SELECT
    store, row_number() OVER (PARTITION BY store ORDER BY faltante_total DESC, employee) AS place,
    * EXCLUDE (store)
FROM employees
WHERE n_faltante > 0
QUALIFY place <= 3
