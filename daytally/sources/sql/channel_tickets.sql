SELECT * FROM tickets WHERE tender = 'PedidosYa'
