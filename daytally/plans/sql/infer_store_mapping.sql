WITH ballots AS (
    SELECT o.store_name, s.store, count(DISTINCT s.row_id) AS votes
    FROM sales s JOIN platform_orders_en o ON o.order_id = s.comment_ref
    WHERE s.store IS NOT NULL AND o.store_name IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT store_name, list(DISTINCT store) AS stores
    FROM store_registry WHERE store IS NOT NULL GROUP BY store_name
)
SELECT
    store_name, store AS inferred_store, votes,
    (sum(votes) OVER (PARTITION BY store_name))::BIGINT AS total_votes,
    CASE
        WHEN stores IS NULL THEN 'unmapped'
        WHEN stores = [store] THEN 'agrees'
        WHEN list_contains(stores, store) THEN 'ambiguous'
        ELSE 'conflict'
    END AS registry_status
FROM ballots LEFT JOIN listed USING (store_name)
QUALIFY row_number() OVER (PARTITION BY store_name ORDER BY votes DESC, store) = 1
