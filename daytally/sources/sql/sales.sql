SELECT * FROM till_orders WHERE order_type = 'H' AND status = 'Completed'
