SELECT
    s.row_id, s.store, s.business_date, s.order_id AS pos_order_id, s.amount AS pos_amount,
    s.comment_ref, o.status AS platform_status, o.cancel_reason, o.cancel_owner
FROM sales s JOIN mapped_orders o ON o.order_id = s.comment_ref AND o.cancel_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY o.exported_at DESC, o.row_id DESC) = 1
