"""File layouts of the exports: banner rows and the mapping from column names to headers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and data tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing(cell: Column) -> Column:
    """Return whether the cell text is a null marker."""
    return F.find_in_set(cell, F.lit(",".join(NULL_MARKERS))) > 0


def null_if_missing(cell: Column) -> Column:
    """Return the cell text, or null if it is a null marker."""
    return F.when(~is_missing(cell), cell)


def position_of(header: Column | str) -> Column:
    """Return the zero-based index of the first match in the ``headers`` column, or -1 if none."""
    return (F.array_position("headers", header) - 1).cast("int")


@dataclass(frozen=True)
class Layout:
    """The layout of one file type. Derive variants with :func:`dataclasses.replace`.

    Attributes:
        kind: The value that identifies this layout in a file archive's ``kind`` column.
        headers: Mapping from target table column name to file header.
        banner_rows: The number of rows above the header row.
    """

    kind: str
    headers: Mapping[str, str]
    banner_rows: int = 0

    def absent_headers(self) -> Column:
        """Return the expected headers missing from the ``headers`` column, sorted."""
        return F.array_except(F.lit(sorted(self.headers.values())), "headers")


TICKET_CSV = Layout(
    "pos",
    {
        "tender": "Tipo de medio de pago",
        "amount": "Importe de pago",
        "order_ts": "Fecha y hora de cierre de ticket",
        "employee": "Empleado de transacción",
        "order_id": "Número de cuenta",
    },
)
PLATFORM_CSV = Layout(
    "platform",
    {
        "store": "Nombre del local",
        "restaurant_id": "ID del restaurante",
        "order_id": "ID de pedido",
        "order_ts": "Fecha del pedido",
        "amount": "Total del pedido",
        "status": "Estado del pedido",
        "cancelled_at": "Cancelado en",
        "cancel_reason": "Motivo de rechazo",
        "cancel_type": "Tipo de rechazo",
    },
)
LEDGER_WORKBOOK = Layout(
    "ledger",
    {
        "entry_date": "Fecha",
        "entry_id": "Asiento",
        "reference": "Referencia",
        "amount": "Montos",
        "cost_center": "Centro Costo",
        "entry_source": "Fuente",
        "entry_type": "Tipo Asiento",
        "origin": "Origen",
    },
    banner_rows=8,
)
PLATFORM_WORKBOOK = Layout(
    "platform",
    {
        "store_name": "Restaurant name",
        "order_id": "Order ID",
        "order_ts": "Order received at",
        "status": "Order status",
        "amount": "Subtotal",
        "cancel_reason": "Cancellation reason",
        "cancel_owner": "Cancellation owner",
    },
    banner_rows=1,
)
TILL_WORKBOOK = Layout(
    "pos",
    {
        "store": "Store",
        "order_id": "Order Number",
        "order_ts": "Order Date / Time",
        "order_type": "Type",
        "status": "Order Status",
        "customer": "Customer Name",
        "phone": "Order Phone No.",
        "amount": "Final Order Price",
        "comments": "Comments",
    },
)
REGISTRY_WORKBOOK = Layout("registry", {"store_name": "NOMBRE", "store": "NUMERO"})

CSV_LAYOUTS = (TICKET_CSV, PLATFORM_CSV)
WORKBOOK_LAYOUTS = (
    LEDGER_WORKBOOK,
    PLATFORM_WORKBOOK,
    TILL_WORKBOOK,
    REGISTRY_WORKBOOK,
)
