"""Business rules for reconciliation, passed to every job as parameters."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Tolerance:
    """The accepted range of POS-minus-platform differences. Both bounds are inclusive."""

    low: Decimal = Decimal("-0.2")
    high: Decimal = Decimal("1")


@dataclass(frozen=True)
class RingUpWindow:
    """The time window around a platform order for its POS sale. Both bounds are inclusive."""

    early_seconds: int = 5 * 60
    late_seconds: int = 60 * 60


@dataclass(frozen=True)
class Rules:
    """Source-specific values and formats used to parse and reconcile the exports.

    Attributes:
        channel: The tender of delivery tickets, and the prefix of delivery ledger references.
        cash_tender: The tender of tickets paid in cash.
        card_tender: The tender of tickets paid by card.
        name_noise: Text that the platform adds to store names but the POS does not.
        cancelled_es: The status of a cancelled order in the platform's Spanish export.
        cancelled_en: The status of a cancelled order in the platform's English export.
        delivery_type: The POS order type for deliveries.
        completed_status: The status of a POS order that was paid and fulfilled.
        date_layouts: Accepted date formats besides ``yyyy-MM-dd``, tried in order.
        thousands_mark: The thousands separator in the Spanish export's amounts.
        decimal_mark: The decimal separator in the Spanish export's amounts.
        tolerance: The range of differences treated as a match.
    """

    channel: str = "PedidosYa"
    cash_tender: str = "Efectivo"
    card_tender: str = "Tarjeta"
    name_noise: str = " Resto"
    cancelled_es: str = "Cancelado"
    cancelled_en: str = "Cancelled"
    delivery_type: str = "H"
    completed_status: str = "Completed"
    date_layouts: tuple[str, ...] = ("MM/dd/yyyy",)
    thousands_mark: str = "."
    decimal_mark: str = ","
    tolerance: Tolerance = Tolerance()


RULES = Rules()
TOLERANCE = RULES.tolerance
RING_UP_WINDOW = RingUpWindow()

# The grain of every rank, total and summary.
STORE_DAY = ("store", "business_date")
