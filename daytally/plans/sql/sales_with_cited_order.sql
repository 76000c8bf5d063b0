SELECT s.*, o.ts AS platform_ts, o.business_date AS platform_date, o.amount AS platform_amount
FROM sales s JOIN active_mapped_orders o ON o.store = s.store AND o.order_id = s.comment_ref
QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY o.row_id DESC) = 1
