SELECT 'unmapped' AS kind, store_name AS name, count(*) AS n_rows
FROM unmapped_orders GROUP BY store_name
UNION ALL
SELECT 'registry', store_name, count(*) FROM store_registry
WHERE store_name IS NOT NULL AND EXISTS (FROM unmapped_orders) GROUP BY store_name
UNION ALL
SELECT 'duplicate', store_name, count(*) FROM store_registry
WHERE store_name IS NOT NULL GROUP BY store_name HAVING count(*) > 1
