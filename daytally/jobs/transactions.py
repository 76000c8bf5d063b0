"""Build a single typed table of the qualifying transactions from all exports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.columns import union_by_name
from daytally.sinks.store import Store, StoredTable
from daytally.sources import tables
from daytally.sources.exports import Exports

TRANSACTIONS = StoredTable("transactions", keys=("business_date",), by_day=True)

_COMMON_COLUMNS = ("row_id", "store", "order_id", "order_ts", "business_date", "amount")
_OPTIONAL_COLUMNS = ("status", "employee", "store_name", "customer")


def build_transactions(exports: Exports) -> DataFrame:
    """Union channel tickets, till sales and the active orders of both platform exports.

    The ``source`` column holds the name of each row's source table.
    """
    sources = [
        (tables.POS_TICKETS, exports.tickets.filter("is_channel"), ["employee"]),
        (
            tables.PLATFORM_ORDERS_ES,
            exports.spanish_orders.filter("is_active"),
            ["status"],
        ),
        (
            tables.POS_ORDERS,
            exports.till_orders.filter("is_sale"),
            ["status", "customer"],
        ),
        (
            tables.PLATFORM_ORDERS_EN,
            exports.mapped_orders.filter("is_active"),
            ["status", "store_name"],
        ),
    ]
    return union_by_name(
        df.select(F.lit(table.name).alias("source"), *_COMMON_COLUMNS, *extra_cols)
        for table, df, extra_cols in sources
    ).select("source", *_COMMON_COLUMNS, *_OPTIONAL_COLUMNS)


def write_transactions(exports: Exports, store: Store) -> DataFrame:
    """Overwrite the date partitions that the exports cover and return the full table.

    Rows with a null date form their own partition.
    """
    transactions = build_transactions(exports)
    with store.batch("days") as batch:
        batch.write(TRANSACTIONS, transactions)
    store.compact_if_due(TRANSACTIONS)
    return store.read(TRANSACTIONS, like=transactions).select(*transactions.columns)


def read_day(store: Store, day: date | None) -> DataFrame:
    """Read one day's transactions, or the undated ones for None, scanning only that partition."""
    return store.read(TRANSACTIONS, where=F.col("business_date").eqNullSafe(day))
