SELECT *, string_split(reference, ' ')[2] AS store
FROM ledger_lines
WHERE starts_with(reference, 'PedidosYa')
