WITH numbers AS (
    SELECT DISTINCT store, try_cast(order_id AS BIGINT) AS number
    FROM tickets WHERE regexp_full_match(order_id, '\d{1,18}')
)
SELECT
    store, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY store ORDER BY number) - 1 AS last_missing,
    last_missing - number AS n_missing
FROM numbers
QUALIFY n_missing > 0
