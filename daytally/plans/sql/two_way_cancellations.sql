SELECT
    row_id, cents(amount)::DECIMAL(18, 2) AS amount, store, restaurant_id, order_id, cancelled_at,
    cancel_reason, cancel_type
FROM spanish_orders
WHERE status = 'Cancelado'
