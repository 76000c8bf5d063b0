"""Parse raw export rows into the typed rows that every plan takes as input.

Each parser preserves all rows and all other columns. Unparseable amounts and timestamps become
null. ``row_id`` is a row's load position: any sortable value that is unique within an input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.money import parse_amount, parse_locale_amount
from daytally.functions.text import clean_id, file_stem, leading_token, referenced_store
from daytally.functions.times import business_date, parse_timestamp
from daytally.operators.columns import strip_substring
from daytally.operators.joins import lookup_join
from daytally.rules import RULES, Rules
from daytally.scratch import materialize

TICKET_FILE_KEYS = ("folder", "file_name")


def drop_footers(lines: DataFrame) -> DataFrame:
    """Remove the last line of each ticket file, regardless of its content."""
    footers = (
        lines.groupBy(*TICKET_FILE_KEYS)
        .agg(F.max("row_id").alias("row_id"))
        .select("row_id")
    )
    # Materialize the footers so Spark knows their size and can broadcast them if small enough.
    return lines.join(materialize(footers, "footers"), "row_id", "left_anti")


def tickets(lines: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse POS tickets from lines without footers, deriving ``store`` from the file name."""
    return _with_time(lines, "order_ts", rules).withColumns(
        {
            "store": file_stem(F.col("file_name")),
            "amount": parse_amount(F.col("amount")),
            "order_id": clean_id(F.col("order_id")),
            "is_channel": _null_safe_equals("tender", rules.channel),
        }
    )


def spanish_orders(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse the platform's Spanish order export, normalizing store names to the POS spelling."""
    amount = parse_locale_amount(
        F.col("amount"), rules.thousands_mark, rules.decimal_mark
    )
    return _with_time(
        strip_substring(df, rules.name_noise), "order_ts", rules
    ).withColumns(
        {
            "amount": amount,
            "order_id": clean_id(F.col("order_id")),
            "is_active": ~_null_safe_equals("status", rules.cancelled_es),
        }
    )


def payouts(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse platform payouts, deriving the business date from the start of the payout period."""
    return _with_time(df, "period_start", rules)


def english_orders(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse the platform's English order export, which identifies stores by name only."""
    is_active = ~_null_safe_equals("status", rules.cancelled_en)
    return _with_time(df, "order_ts", rules).withColumn("is_active", is_active)


def filter_numbered_names(registry: DataFrame) -> DataFrame:
    """Return the registry rows that have a store number and so can map an order to a store."""
    return registry.filter(F.col("store").isNotNull()).select("store_name", "store")


def map_stores(orders: DataFrame, registry: DataFrame, how: str = "inner") -> DataFrame:
    """Look up each order's ``store`` number by name, returning one row per registry match.

    Unmatched orders are dropped, or kept with a null store when ``how="left"``.
    """
    return lookup_join(orders, filter_numbered_names(registry), ["store_name"], how)


def till_orders(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse POS orders.

    ``is_sale`` flags completed deliveries. ``comment_ref`` is the order ID cited in the comments.
    """
    is_sale = _null_safe_equals("order_type", rules.delivery_type) & _null_safe_equals(
        "status", rules.completed_status
    )
    return _with_time(df, "order_ts", rules).withColumns(
        {"comment_ref": leading_token(F.col("comments")), "is_sale": is_sale}
    )


def ledger_entries(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse ledger entries.

    ``is_posting`` flags entries of the delivery channel. ``store`` is extracted from the reference.
    """
    reference = F.col("reference")
    return _with_time(df, "entry_date", rules).withColumns(
        {
            "store": referenced_store(reference),
            "is_posting": reference.isNotNull() & reference.startswith(rules.channel),
        }
    )


def _with_time(df: DataFrame, col_name: str, rules: Rules) -> DataFrame:
    parsed_df = df.withColumn(
        col_name, parse_timestamp(F.col(col_name), rules.date_layouts)
    )
    return parsed_df.withColumn("business_date", business_date(F.col(col_name)))


def _null_safe_equals(col_name: str, value: str) -> Column:
    """Compare without returning null, so an order with a null status counts as not cancelled."""
    return F.col(col_name).eqNullSafe(value)
