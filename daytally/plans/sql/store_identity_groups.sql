WITH RECURSIVE entries AS (
    SELECT DISTINCT store_name, store FROM store_registry WHERE store IS NOT NULL
), reached (store, other) AS (
    SELECT store, store FROM entries
    UNION
    SELECT r.store, b.store
    FROM reached r JOIN entries a ON a.store = r.other JOIN entries b USING (store_name)
)
SELECT
    r.store, min(other) AS group_store, count(DISTINCT other) AS n_stores,
    count(DISTINCT store_name) AS n_names
FROM reached r JOIN entries e ON e.store = r.other
GROUP BY r.store
