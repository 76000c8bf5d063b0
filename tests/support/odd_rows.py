"""Synthetic edge-case rows: nulls, duplicates, ties, malformed values and one skewed store-day.

Stores, amounts and timestamps come from small pools, so keys collide and values hit every boundary.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.frames import ALL_TABLES, read_rows, write_rows

INVALID_TIMESTAMPS = (
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01 24:00",
    "2024-03-01\n",
)
EXTREME_TIMESTAMPS = (
    "0001-01-01",
    "1582-10-10 01:00",
    "12/31/1969 23:59:59",
    "9999-12-31 23:59:59",
)
INVALID_AMOUNTS = (
    None,
    "",
    "abc",
    "+5",
    "5.",
    ".5",
    "1e2",
    "5.12345",
    "1234567890123",
    "٥",
    "5\n",
)
VALID_AMOUNTS = (
    "5",
    "5.00",
    "10",
    "10",
    "9",
    "9.2",
    "8.99",
    "10.21",
    "2.665",
    "2.675",
    "-5",
    "0",
    "700",
)
STORES = ("Hot", "Hot", "Hot", "Vía 1.5+A", "hot", "", "\U0001f355", "Ａ")
STORE_NUMBERS = ("901", "901", "901", "902", "1000", "", None)
STORE_NAMES = ("Hot", "Hot", "Hot", "Twice", "Either", "Blank", "Nowhere", "", None)
STORE_REGISTRY = (
    ("Hot", "901"),
    ("Twice", "902"),
    ("Twice", "902"),
    ("Either", "902"),
    ("Either", "1000"),
    ("Blank", None),
    (None, "77"),
    ("", ""),
)


def copy_with_edge_case_rows(source_dir, target_dir, n_rows=600):
    """Copy a data directory and append edge-case rows with randomly ordered row IDs."""
    rng = _RandomRowGenerator(7)
    row_factories = {
        "pos_tickets": rng.ticket,
        "platform_orders_es": rng.spanish_order,
        "platform_orders_en": rng.english_order,
        "pos_orders": rng.till_order,
        "ledger_entries": rng.ledger_line,
        "platform_payouts": rng.payout,
    }
    for table in ALL_TABLES:
        rows = read_rows(table, source_dir)
        if table.name in row_factories:
            extra_rows = [row_factories[table.name]() for _ in range(n_rows)]
            extra_rows += rng.choices(extra_rows, k=n_rows // 5)
        elif table.name == "store_registry":
            extra_rows = [
                {"store_name": name, "store": store} for name, store in STORE_REGISTRY
            ]
        else:
            extra_rows = rows[:2]
        ids = rng.sample(range(100_000, 200_000), len(extra_rows))
        rows += [
            {**row, table.schema.names[0]: new_id, "exported_at": rng.export_time()}
            for row, new_id in zip(extra_rows, ids)
        ]
        write_rows(table, rows, table.path(target_dir))
    return str(target_dir)


class _RandomRowGenerator(random.Random):
    def export_time(self):
        return datetime(2024, 3, 5) + timedelta(days=self.randint(-3, 8))

    def time(self):
        if self.random() < 0.1:
            return self.choice(INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS)
        day = datetime(2024, 3, 10) - timedelta(
            days=self.choice([0] * 8 + list(range(12)))
        )
        minutes = self.choice((-5, 0, 2, 4, 55, 60, 150, 720, 1_000))
        timestamp = day + timedelta(
            minutes=minutes, seconds=self.choice((0, 0, 0, 1, -1))
        )
        formats = ["%Y-%m-%d %H:%M:%S"] * 4 + ["%m/%d/%Y %H:%M", "%Y-%m-%d"]
        return timestamp.strftime(self.choice(formats))

    def amount_text(self):
        return self.choice(INVALID_AMOUNTS if self.random() < 0.1 else VALID_AMOUNTS)

    def amount(self):
        return None if self.random() < 0.1 else Decimal(self.choice(VALID_AMOUNTS))

    def order_id(self):
        edge_case_ids = (
            None,
            "",
            "007",
            "7",
            "7.0",
            "A.0",
            "W12",
            " 7",
            "9" * 38,
            "1" * 39,
            "0",
            "0",
        )
        return (
            self.choice(edge_case_ids)
            if self.random() < 0.3
            else str(self.randint(1, 150))
        )

    def ticket(self):
        return {
            "folder": self.choice(("first", "second")),
            "file_name": self.choice(STORES) + self.choice((".csv", ".csv", "")),
            "tender": self.choice(
                ["PedidosYa"] * 8 + ["Efectivo", "Tarjeta", "pedidos ya", None]
            ),
            "amount": self.amount_text(),
            "order_ts": self.time(),
            "employee": self.choice(("E1", "E2", "e1", "É", "", None)),
            "order_id": self.order_id(),
        }

    def spanish_order(self):
        def add_noise(text):
            return text and text + self.choice(("", "", "", " Resto", " Re Restosto"))

        amount = self.amount_text()
        return {
            "store": add_noise(self.choice((*STORES, "Hott", None))),
            "restaurant_id": add_noise("1"),
            "order_id": add_noise(self.order_id()),
            "order_ts": add_noise(self.time()),
            "amount": add_noise(
                amount and self.choice([amount.replace(".", ",")] * 9 + [amount])
            ),
            "status": add_noise(
                self.choice(["Entregado"] * 5 + ["Cancelado", "cancelado", None])
            ),
            "cancel_reason": add_noise(self.choice(("Tarde\ny frío", None))),
        }

    def english_order(self):
        is_filler = self.random() < 0.1
        return {
            "store_name": (
                f"Stall {self.randint(1, 14)}"
                if is_filler
                else self.choice(STORE_NAMES)
            ),
            "order_id": self.choice(("0", "0", "7")) if is_filler else self.order_id(),
            "order_ts": self.time(),
            "status": self.choice(
                ["Delivered"] * 4 + ["Cancelled", "Cancelled ", None]
            ),
            "amount": self.amount(),
            "cancel_reason": self.choice((None, None, None, None, "Late", "")),
            "cancel_owner": self.choice(("Vendor", None)),
        }

    def till_order(self):
        order_ref = self.order_id() or ""
        comments = [f"{order_ref};app;x"] * 6 + [
            f"{order_ref}\n;",
            f"{order_ref}\r;",
            order_ref,
            None,
        ]
        return {
            "store": self.choice(STORE_NUMBERS),
            "order_id": self.order_id(),
            "order_ts": self.time(),
            "order_type": self.choice(["H"] * 8 + ["C", None]),
            "status": self.choice(["Completed"] * 8 + ["Void", None]),
            "phone": self.choice(("000-0000-0000", "000-0000-0001", "", None)),
            "amount": self.amount(),
            "comments": self.choice(comments),
        }

    def payout(self):
        return {
            "payout_id": self.order_id(),
            "restaurant_id": self.choice(("1", "1", "2", "", None)),
            "period_start": self.time(),
            "commission": self.amount(),
            "refunds": self.amount(),
            "amount": self.amount(),
        }

    def ledger_line(self):
        store = self.choice((*STORE_NUMBERS, "999"))
        templates = ["PedidosYa {}"] * 5 + [
            "PedidosYaX {} x",
            "PedidosYa  {}",
            "PedidosYa",
            "Cash {}",
        ]
        return {
            "entry_date": self.time(),
            "reference": store and self.choice(templates).format(store),
            "amount": self.amount(),
        }
