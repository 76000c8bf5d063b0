SELECT DISTINCT row_id, store, order_id, business_date, amount, CASE
    WHEN EXISTS (FROM till_orders t WHERE t.store = o.store AND t.comment_ref = o.order_id)
        THEN 'not_a_sale'
    WHEN EXISTS (FROM sales s WHERE s.comment_ref = o.order_id) THEN 'other_store'
    ELSE 'not_cited'
END AS cause
FROM active_mapped_orders o
WHERE NOT EXISTS (FROM sales s WHERE s.store = o.store AND s.comment_ref = o.order_id)
