"""Amounts and times that cannot be read.

Plans treat such a cell as null. A finding is ``fatal`` if the cell would change a report's
figures unnoticed, and a strict run stops on those. These functions take the rows still as text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.errors import InputError
from daytally.operators.columns import union_by_name
from daytally.operators.joins import flag_membership
from daytally.rules import RULES, Rules
from daytally.sources import tables, typed


def check_two_way_inputs(
    raw_tickets: DataFrame, raw_orders: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Find unparseable values in tickets and Spanish orders.

    Findings on channel ticket amounts and platform order amounts are fatal.
    """
    tickets = typed.tickets(_with_raw_text(raw_tickets, "amount", "order_ts"), rules)
    orders = typed.spanish_orders(
        _with_raw_text(raw_orders, "amount", "order_ts"), rules
    )
    never, always = F.lit(False), F.lit(True)
    return union_by_name(
        [
            _build_findings(
                tickets, tables.POS_TICKETS, amount=F.col("is_channel"), order_ts=never
            ),
            _build_findings(
                orders, tables.PLATFORM_ORDERS_ES, amount=always, order_ts=never
            ),
        ]
    )


def check_audit_inputs(
    raw_ledger: DataFrame,
    raw_till_orders: DataFrame,
    raw_orders: DataFrame,
    registry: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Find unparseable values in the audit inputs.

    Findings on the timestamps of sales and of active mapped orders are fatal.
    """
    ledger = typed.ledger_entries(_with_raw_text(raw_ledger, "entry_date"), rules)
    till_orders = typed.till_orders(_with_raw_text(raw_till_orders, "order_ts"), rules)
    orders = typed.english_orders(_with_raw_text(raw_orders, "order_ts"), rules)
    orders = flag_membership(
        orders, typed.filter_numbered_names(registry), ["store_name"], "is_mapped"
    )
    is_audited = F.col("is_active") & F.col("is_mapped")
    return union_by_name(
        [
            _build_findings(ledger, tables.LEDGER_ENTRIES, entry_date=F.lit(False)),
            _build_findings(till_orders, tables.POS_ORDERS, order_ts=F.col("is_sale")),
            _build_findings(orders, tables.PLATFORM_ORDERS_EN, order_ts=is_audited),
        ]
    )


def raise_on_fatal(findings: DataFrame) -> None:
    """Raise ``InputError`` if any findings are fatal, reporting the count and the first one."""
    example = F.min(F.struct("source", "row_id", "column_name", "raw_text"))
    n_fatal, first = findings.filter("fatal").agg(F.count("*"), example).first()
    if n_fatal:
        raise InputError(
            f"{n_fatal} cell(s) that the figures depend on cannot be read. The first is "
            f"{first.column_name} {first.raw_text!r} in {first.source}, at {first.row_id}."
        )


def _with_raw_text(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumn("text", F.struct(*columns))


def _build_findings(
    df: DataFrame, source: tables.Table, **fatal_conditions: Column
) -> DataFrame:
    finding_structs = []
    any_unparseable = F.lit(False)
    for column, is_fatal in fatal_conditions.items():
        raw_text = F.col(f"text.{column}")
        is_unparseable = raw_text.isNotNull() & F.col(column).isNull()
        any_unparseable |= is_unparseable
        finding_structs.append(
            F.struct(
                F.lit(column).alias("column_name"),
                F.when(is_unparseable, raw_text).alias("raw_text"),
                is_fatal.alias("fatal"),
            )
        )
    return (
        df.filter(any_unparseable)
        .select(
            F.lit(source.name).alias("source"),
            "row_id",
            F.inline(F.array(*finding_structs)),
        )
        .filter(F.col("raw_text").isNotNull())
    )
