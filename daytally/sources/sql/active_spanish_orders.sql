SELECT * FROM spanish_orders WHERE status IS DISTINCT FROM 'Cancelado'
