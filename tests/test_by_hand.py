"""Test the quality, matching and analysis queries against hand-computed results on synthetic rows."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from daytally.queries import get_catalog
from tests.support.frames import count_rows, write_data_dir


def march_date(day):
    return date(2024, 3, day)


# Day, tender, amount, ticket number and employee. The last row is the footer.
TICKETS = [
    (1, "PedidosYa", "12", "1", "E1"),
    (2, "PedidosYa", "13", "2", "E2"),
    (3, "PedidosYa", "15", "3.0", "E2"),
    (4, "PedidosYa", "10", "4", "E1"),
    (5, "PedidosYa", "10", "5", "E1"),
    (6, "PedidosYa", "10", "6", "E1"),
    (7, "PedidosYa", "40", "9", "E3"),
    (1, "Efectivo", "4", "010", "E1"),
    (1, "Efectivo", "4.00", "010", "E1"),
    (1, "pedidos YA", "7", "11", "E1"),
    (8, "PedidosYa", "600", "12", None),
    (8, "Total", "726", None, None),
]
# The platform has one order with an amount of 10 on each of these days.
ORDER_DAYS = (1, 2, 3, 4, 5, 6, 7, 9)
# Order ID, time, status, amount and cancellation reason.
AUDITED_ORDERS = [
    ("A1", "01 12:00", "Delivered", 20, None),
    ("A2", "01 23:50", "Delivered", 10, None),
    ("A3", "02 13:00", "Delivered", 8, None),
    ("A4", "02 14:00", "Delivered", 9, None),
    ("A5", "02 15:00", "Cancelled", 5, "Late"),
    ("A6", "02 16:00", "Delivered", 7, "Late"),
]
# Store, time, status, amount and comment.
TILL_ORDERS = [
    ("101", "01 12:05", "Completed", 20, "A1;"),
    ("101", "02 00:30", "Completed", 12, "A2;"),
    ("101", "02 13:05", "Void", 8, "A3;"),
    ("102", "02 14:05", "Completed", 9, "A4;"),
]
# All postings are dated March 2.
LEDGER_POSTINGS = [
    (" 101", 20),
    (" 999", 1),
    (" 102", 9),
    (" 102", 9),
    (" 102", -9),
    ("", 3),
]
STORE_REGISTRY = [
    ("Centro", "101"),
    ("Antiguo", "101"),
    ("Antiguo", "100"),
    ("Norte", "102"),
]

EXPECTED_RESULTS = {
    "footer_control_totals": (
        "n_tickets ticket_total gap status",
        [(11, 725, 1, "differs")],
    ),
    "repeated_tickets": ("first_row_id n_copies n_files excess_amount", [(8, 2, 1, 4)]),
    "ticket_number_gaps": ("first_missing last_missing n_missing", [(7, 8, 2)]),
    "tender_mix": (
        "n_tickets channel_total near_channel_total cash_total",
        [
            (4, 12, 7, 8),
            *((1, amount, 0, 0) for amount in (13, 15, 10, 10, 10, 40, 600)),
        ],
    ),
    "missing_days_notice": (
        "missing_side days",
        [("platform", "2024-03-08"), ("pos", "2024-03-09")],
    ),
    "discrepancy_streaks": (
        "verdict first_date n_days gap_total",
        [("FALTANTE", march_date(1), 3, 10)],
    ),
    "store_day_outliers": (
        "business_date gap usual_gap usual_spread",
        [(march_date(7), 30, 2, 2)],
    ),
    "employee_shortage_ranking": (
        "place employee n_tickets faltante_total",
        [(1, "E3", 1, 30), (2, "E2", 2, 8), (3, "E1", 4, 2)],
    ),
    "monetary_unit_sample": ("row_id running_total hits", [(11, 710, 1)]),
    "platform_payout_reconciliation": (
        "week_start n_order_days n_payouts expected paid status",
        [
            (date(2024, 2, 26), 3, 1, 23, 23, "settled"),
            (march_date(4), 5, 0, 50, 0, "unpaid"),
        ],
    ),
    "suspect_postings": (
        "row_id problem",
        [(1, "previous_day"), (2, "unknown_store"), (4, "duplicate"), (5, "reversal")]
        + [(6, "incomplete")],
    ),
    "running_ledger_gap": (
        "store day_gap running_gap last_clear_date",
        [("101", -20, -20, None), ("101", 8, -12, None)]
        + [("102", 0, 0, march_date(2)), ("999", 1, 1, None)],
    ),
    "unbooked_sales_aging": ("row_id open_amount age_days", [(2, 12, 0)]),
    "orders_never_rung": (
        "order_id cause",
        [("A3", "not_a_sale"), ("A4", "other_store"), ("A6", "not_cited")],
    ),
    "reference_reconciliation": (
        "order_ref outcome",
        [("A1", "matched"), ("A2", "amount_differs"), ("A4", "pos_only")]
        + [(order_id, "platform_only") for order_id in ("A3", "A4", "A6")],
    ),
    "ring_up_lag_profile": ("n_sales median_lag p90_lag n_over_30", [(2, 5, 40, 1)]),
    "midnight_cutoff_adjustments": (
        "pos_date pos_total max_gap_seconds",
        [(march_date(2), 12, 2400)],
    ),
    "waterfall_matching": (
        "pos_row_id platform_row_id matched_by",
        [(1, 1, "reference"), (2, 2, "reference"), (4, None, "none")]
        + [(None, row_id, "none") for row_id in (3, 4, 6)],
    ),
    "store_identity_groups": (
        "store group_store n_names",
        [("100", "100", 2), ("101", "100", 2), ("102", "102", 1)],
    ),
    "cancellation_breakdown": (
        "lost_amount disputed_amount share_of_orders",
        [(5, 7, 2 / 6)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_row(columns, values, **common_fields):
        return {**dict(zip(columns.split(), values, strict=True)), **common_fields}

    def expand_order(key, time, status, amount, note):
        return key, f"2024-03-{time}", status, Decimal(amount), note

    ticket_cols = "order_ts tender amount order_id employee"
    payout_cols = "amount exported_at"
    order_cols = "order_id order_ts status amount cancel_reason"
    sale_cols = "store order_ts status amount comments"
    payout_fields = {
        "payout_id": "P",
        "restaurant_id": "R",
        "period_start": "2024-02-28",
    }
    return write_data_dir(
        tmp_path_factory.mktemp("by-hand"),
        pos_tickets=[
            make_row(ticket_cols, [str(march_date(day)), *rest], file_name="A.csv")
            for day, *rest in TICKETS
        ],
        platform_orders_es=[
            {
                "store": "A",
                "restaurant_id": "R",
                "order_ts": str(march_date(day)),
                "amount": "10",
            }
            for day in ORDER_DAYS
        ],
        # The corrected payout statement is loaded before the original that it supersedes.
        platform_payouts=[
            make_row(
                payout_cols,
                [amount, datetime(2024, 3, day)],
                commission=6,
                refunds=1,
                **payout_fields,
            )
            for amount, day in ((23, 9), (20, 5))
        ],
        platform_orders_en=[
            make_row(order_cols, expand_order(*o), store_name="Centro")
            for o in AUDITED_ORDERS
        ],
        pos_orders=[
            make_row(sale_cols, expand_order(*row), order_type="H")
            for row in TILL_ORDERS
        ],
        ledger_entries=[
            {
                "entry_date": "2024-03-02",
                "reference": f"PedidosYa{store}",
                "amount": amount,
            }
            for store, amount in LEDGER_POSTINGS
        ],
        store_registry=[make_row("store_name store", row) for row in STORE_REGISTRY],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    assert count_rows(
        get_catalog()[name](spark, data_dir), *columns.split()
    ) == Counter(expected_rows)
