-- Each pass numbers the unmatched rows within their groups; equal numbers of both sides pair.
WITH sides AS (
    SELECT true AS is_sale, row_id, store, business_date, ts, amount, comment_ref AS id FROM sales
    UNION
    SELECT false, row_id, store, business_date, ts, amount, order_id FROM active_mapped_orders
), by_id AS (
    SELECT *, row_number() OVER (PARTITION BY is_sale, store, id ORDER BY ts, row_id) AS id_place
    FROM sides WHERE store IS NOT NULL AND ts IS NOT NULL
), after_id AS (
    FROM by_id QUALIFY id IS NULL OR count(*) OVER (PARTITION BY store, id, id_place) = 1
), by_amount AS (
    SELECT *, row_number() OVER (
        PARTITION BY is_sale, store, business_date, amount ORDER BY ts, row_id
    ) AS amount_place
    FROM after_id
), after_amount AS (
    FROM by_amount QUALIFY amount IS NULL
        OR count(*) OVER (PARTITION BY store, business_date, amount, amount_place) = 1
), by_rank AS (
    SELECT *, row_number() OVER (
        PARTITION BY is_sale, store, business_date ORDER BY amount DESC NULLS LAST, row_id
    ) AS rank_place
    FROM after_amount
), matches (store, business_date, pos_row_id, platform_row_id, matched_by, sold, ordered) AS (
    SELECT store, s.business_date, s.row_id, o.row_id, 'reference', s.amount, o.amount
    FROM by_id s JOIN by_id o USING (store, id, id_place)
    WHERE s.is_sale AND NOT o.is_sale
    UNION ALL
    SELECT store, business_date, s.row_id, o.row_id, 'amount', amount, amount
    FROM by_amount s JOIN by_amount o USING (store, business_date, amount, amount_place)
    WHERE s.is_sale AND NOT o.is_sale
    UNION ALL
    SELECT
        store, business_date, s.row_id, o.row_id,
        if(s.row_id IS NULL OR o.row_id IS NULL, 'none', 'rank'), s.amount, o.amount
    FROM (FROM by_rank WHERE is_sale) s
    FULL JOIN (FROM by_rank WHERE NOT is_sale) o USING (store, business_date, rank_place)
)
SELECT
    * EXCLUDE (sold, ordered),
    (coalesce(sold, 0) - coalesce(ordered, 0))::DECIMAL(18, 4) AS difference
FROM matches
