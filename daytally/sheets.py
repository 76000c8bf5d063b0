"""Report sheet layouts: ordered mappings from column names to the labels that auditors use."""

TWO_WAY_SUMMARY = {
    "store": "TIENDA_SIMPHONY",
    "business_date": "FECHA_SIMPHONY",
    "pos_total": "MONTO_SIMPHONY",
    "platform_store": "TIENDA_PEDIDOSYA",
    "platform_date": "FECHA_PEDIDOSYA",
    "platform_total": "MONTO_PEDIDOSYA",
    "discount_difference": "DIFERENCIA_DESCUENTO",
    "explained_difference": "DIFERENCIA_ANALISIS",
    "residual": "DIFERENCIA_REAL",
}

TWO_WAY_PAIRS = {
    "store": "TIENDA_UNICO",
    "business_date": "FECHA_UNICO",
    "seq": "CONTADOR_UNICO",
    "pos_seq": "CONTADOR_ST",
    "pos_key": "MATCH_ST",
    "pos_store": "TIENDA_ST",
    "pos_employee": "EMPLEADO_ST",
    "pos_ts": "FECHA_HORA_ST",
    "pos_date": "FECHA_ST",
    "pos_time": "HORA_ST",
    "pos_order_id": "NUMERO_ST",
    "pos_amount": "TOTAL_ST",
    "platform_seq": "CONTADOR_PED_YA",
    "platform_key": "MATCH_PED_YA",
    "platform_store": "TIENDA_PED_YA",
    "platform_status": "ESTADO_PED_YA",
    "platform_ts": "FECHA_HORA_PED_YA",
    "platform_date": "FECHA_PED_YA",
    "platform_time": "HORA_PED_YA",
    "platform_order_id": "NUMERO_PED_YA",
    "platform_amount": "TOTAL_PED_YA",
    "difference": "DIFERENCIA",
    "verdict": "VERIFICADOR",
}

TWO_WAY_STORE_VIEW = {
    "business_date": "Order Date",
    "pos_employee": "Empleado",
    "pos_order_id": "Numero",
    "pos_store": "Store",
    "pos_amount": "Monto",
    "difference": "DIFERENCIA DESCUENTO",
    "platform_store": "Store Pedidos Ya",
    "platform_order_id": "Order ID",
    "platform_date": "Fecha",
    "platform_amount": "Subtotal",
    "pos_time": "Hora ST",
    "platform_time": "Hora Pedidos Ya",
}

TWO_WAY_CANCELLATIONS = {
    "amount": "Total del pedido",
    "store": "Nombre del local",
    "restaurant_id": "ID del restaurante",
    "order_id": "ID de pedido",
    "cancelled_at": "Cancelado en",
    "cancel_reason": "Motivo de rechazo",
    "cancel_type": "Tipo de rechazo",
}

POSTINGS = {
    "business_date": "FECHA_CUADRE",
    "store": "TIENDA",
    "ledger_amount": "MONTOS_CUADRE",
}

THREE_WAY_SUMMARY = {
    "business_date": "FECHA_SOFT",
    "store": "TIENDA_SOFT",
    "ledger_amount": "MONTOS_SOFT",
    "platform_date": "FECHA_PEDIDOSYA",
    "platform_store": "TIENDA_PEDIDOSYA",
    "platform_total": "MONTOS_PEDIDOSYA",
    "explained_difference": "DIFERENCIA_DESCUENTOS_TOTAL",
    "residual": "DIFERENCIA_REAL",
}

_PAIR_KEYS = {
    "store": "TIENDA_UNICA",
    "business_date": "FECHA_UNICA",
    "seq": "CONTADOR_UNICO",
}
_PAIR_DETAILS = {
    "comment_ref": "MATCH_PED_YA",
    "ref_matches": "VALIDACION_MATCH",
    "is_cancelled": "VALIDACION_CANCELADAS",
    "pos_store": "TIENDA_PWR",
    "pos_ts": "FECHA_HORA_PWR",
    "pos_date": "FECHA_PWR",
    "pos_time": "HORA_PWR",
    "pos_type": "TIPO_ORDEN_PWR",
    "pos_status": "STATUS_ORDEN_PWR",
    "pos_order_id": "NUMERO_ORDEN_PWR",
    "pos_customer": "NOMBRE_CLT_PWR",
    "pos_phone": "TELEFONO_PWR",
    "pos_amount": "PRECIO_PWR",
    "pos_comments": "COMENTARIOS",
    "pos_seq": "CONTADOR_PWR",
    "pos_key": "COD_INTERNO_PWR",
    "platform_store": "TIENDA_PED_YA",
    "platform_store_name": "NOMBRE_TIENDA_PED_YA",
    "platform_ts": "FECHA_HORA_PED_YA",
    "platform_date": "FECHA_PED_YA",
    "platform_time": "HORA_PED_YA",
    "platform_order_id": "NUMERO_ORDEN_PED_YA",
    "platform_amount": "PRECIO_PED_YA",
    "platform_seq": "CONTADOR_PED_YA",
    "platform_key": "COD_INTERNO_PED_YA",
    "difference": "DIFERENCIA_DESCUENTO",
}
AMOUNT_PAIRS = {**_PAIR_KEYS, "whole_difference": "DIF", **_PAIR_DETAILS}
SEQUENCE_PAIRS = {**_PAIR_KEYS, "lag_minutes": "MINS", **_PAIR_DETAILS}

DRILLDOWN = {
    **{f"summary_{name}": label for name, label in THREE_WAY_SUMMARY.items()},
    **SEQUENCE_PAIRS,
}

THREE_WAY_STORE_VIEW = {
    "store": "Store",
    "business_date": "Order Date",
    "pos_order_id": "Order Number",
    "pos_type": "Type",
    "pos_status": "Order Status",
    "pos_customer": "Customer Name",
    "pos_phone": "Order Phone No.",
    "pos_amount": "Final Order Price",
    "difference": "DIFERENCIA DESCUENTO",
    "platform_amount": "Subtotal",
    "platform_date": "FECHA",
    "platform_store_name": "Restaurant name",
    "platform_store": "TIENDA",
    "platform_order_id": "Order ID",
    "pos_comments": "Comentarios",
}

THREE_WAY_CANCELLATIONS = {
    "store": "NUMERO_RESTAURANTE",
    "store_name": "NOMBRE_RESTAURANTE",
    "order_ts": "FECHA_HORA_RESTAURANTE",
    "order_id": "NUMERO_ID",
    "amount": "SUBTOTAL",
    "cancel_reason": "RAZON_CANCELACION",
    "cancel_owner": "PERSONAL_CANCELACION",
}

# Sheet titles that auditors use.
TWO_WAY_TITLES = {
    "summary": "CUADRE",
    "store_view": "ANALISIS TIENDA",
    "cancellations": "ORDENES CANCELADAS",
}
AUDIT_TITLES = {
    "summary": "CUADRE",
    "pairs": "ANALISIS_PWR_PEDYA",
    "store_view": "ANALISIS_TIENDA",
    "drilldown": "ANALISIS_TIENDA_MONTOS",
    "cancellations": "CANCELADAS",
}

LABELS_BY_QUERY = {
    "two_way_summary": TWO_WAY_SUMMARY,
    "two_way_pairs": TWO_WAY_PAIRS,
    "two_way_store_view": TWO_WAY_STORE_VIEW,
    "two_way_cancellations": TWO_WAY_CANCELLATIONS,
    "ledger_postings": POSTINGS,
    "three_way_summary": THREE_WAY_SUMMARY,
    "three_way_pairs": AMOUNT_PAIRS,
    "three_way_store_view": THREE_WAY_STORE_VIEW,
    "three_way_cancellations": THREE_WAY_CANCELLATIONS,
    "sequence_pairs": SEQUENCE_PAIRS,
    "summary_drilldown": DRILLDOWN,
    "dual_pairing": AMOUNT_PAIRS | SEQUENCE_PAIRS,
}
