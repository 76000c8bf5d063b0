(
    SELECT 'store' AS dimension, store AS value FROM channel_tickets WHERE ts IS NOT NULL
    EXCEPT SELECT 'store', store FROM active_spanish_orders
) UNION ALL (
    SELECT 'date', business_date::VARCHAR FROM channel_tickets WHERE ts IS NOT NULL
    EXCEPT SELECT 'date', business_date::VARCHAR FROM active_spanish_orders
)
