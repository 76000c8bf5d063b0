SELECT * FROM mapped_orders WHERE status IS DISTINCT FROM 'Cancelled'
