"""Audit checks that use only the POS ticket exports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.functions.text import ascii_lower, parse_numeric_id
from daytally.operators.columns import all_not_null, where_parsed
from daytally.operators.joins import lookup_join
from daytally.operators.running import (
    PreviousNonNull,
    RunningSum,
    with_running_measures,
    with_offsets,
)
from daytally.rules import RULES, STORE_DAY, Rules
from daytally.scratch import materialize
from daytally.sources import summed, typed

# Tickets that match on all of these columns are duplicates of the same sale.
TICKET_DEDUP_KEYS = ("store", "order_id", "order_ts", "tender", "amount")


def footer_control_totals(raw_lines: DataFrame) -> DataFrame:
    """Compare each file's footer with the sum of its tickets. Takes raw lines, footers included."""
    file_totals = (
        raw_lines.withColumn("amount", money.parse_amount(F.col("amount")))
        .groupBy(*typed.TICKET_FILE_KEYS)
        .agg(
            (F.count("*") - 1).alias("n_tickets"),
            money.total("amount").alias("file_total"),
            F.max_by("amount", "row_id").alias("footer_amount"),
            F.max_by(F.col("order_id").isNotNull(), "row_id").alias("ends_in_sale"),
        )
    )
    ticket_total = money.amount_difference(
        "file_total", "footer_amount", money.TOTAL_TYPE
    )
    gap = (F.col("footer_amount") - ticket_total).cast(money.TOTAL_TYPE)
    status = (
        F.when(F.col("ends_in_sale"), "last_row_is_sale")
        .when(gap.isNull(), "no_total")
        .when(gap == 0, "agrees")
        .otherwise("differs")
    )
    return file_totals.select(
        *typed.TICKET_FILE_KEYS,
        "n_tickets",
        ticket_total.alias("ticket_total"),
        "footer_amount",
        gap.alias("gap"),
        status.alias("status"),
    )


def repeated_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets that appear more than once, with the excess amount their duplicates add."""
    per_file = (
        where_parsed(tickets, all_not_null(["order_id", "order_ts"]))
        .groupBy(*TICKET_DEDUP_KEYS, *typed.TICKET_FILE_KEYS)
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("n_copies"))
    )
    per_ticket = per_file.groupBy(*TICKET_DEDUP_KEYS).agg(
        F.min("row_id").alias("first_row_id"),
        F.sum("n_copies").alias("n_copies"),
        F.count("*").alias("n_files"),
    )
    excess = money.fill_zero(F.col("amount") * (F.col("n_copies") - 1)).cast(
        money.TOTAL_TYPE
    )
    return per_ticket.filter("n_copies > 1").select(
        "first_row_id",
        *TICKET_DEDUP_KEYS,
        "n_copies",
        "n_files",
        excess.alias("excess_amount"),
    )


def find_ticket_number_gaps(tickets: DataFrame) -> DataFrame:
    """Return the ranges of ticket numbers missing between each store's minimum and maximum."""
    number = F.col("number")
    previous = F.col("previous")
    numbered = tickets.withColumn(
        "number", parse_numeric_id(F.col("order_id"), 18).cast("long")
    )
    numbered = where_parsed(numbered, number.isNotNull())
    with_previous = with_running_measures(
        numbered, ["store"], ["number", "row_id"], previous=PreviousNonNull(number)
    )
    return with_previous.filter(number - previous > 1).select(
        "store",
        (previous + 1).alias("first_missing"),
        (number - 1).alias("last_missing"),
        (number - previous - 1).alias("n_missing"),
    )


def tender_mix(raw_lines: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Sum each store-day's sales by tender type, reporting misspelt channel tenders separately.

    Takes raw lines, footers included.
    """
    tender = F.col("tender")
    tender_kind = (
        F.when(tender == rules.channel, "channel")
        .when(tender == rules.cash_tender, "cash")
        .when(tender == rules.card_tender, "card")
        .when(
            _normalize_tender(tender) == _normalize_tender(F.lit(rules.channel)),
            "near_channel",
        )
        .otherwise("other")
    )
    total_columns = [
        money.total_if(F.col("kind") == name, "amount").alias(f"{name}_total")
        for name in ("channel", "near_channel", "cash", "card", "other")
    ]
    totals_by_kind = summed.sum_without_footers(
        typed.tickets(raw_lines, rules).withColumn("kind", tender_kind), "kind"
    )
    return totals_by_kind.groupBy(*STORE_DAY).agg(
        F.sum("n_rows").alias("n_tickets"), *total_columns
    )


def _normalize_tender(tender: Column) -> Column:
    return ascii_lower(F.replace(tender, F.lit(" ")))


def monetary_unit_sample(
    tickets: DataFrame,
    interval: Decimal = Decimal(500),
    first_point: Decimal = Decimal(250),
) -> DataFrame:
    """Draw an audit sample in which each monetary unit is equally likely to be selected.

    Channel ticket amounts are accumulated by store and load order. A ticket is selected if its
    range of the running total contains one of the evenly spaced sampling points. ``hits`` is the
    number of points in that range.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval.")

    def count_points_up_to(position: Column) -> Column:
        return F.call_function(
            "div", position + (interval - first_point), F.lit(interval)
        )

    amount = F.col("amount")
    running_total = F.col("running_total")
    columns = ["row_id", "store", "order_id", "amount"]
    paid_tickets = where_parsed(tickets.filter("is_channel"), amount > 0).select(
        *columns
    )
    paid_tickets = materialize(paid_tickets, "tickets")
    store_totals = paid_tickets.groupBy("store").agg(
        money.total(amount).alias("store_total")
    )
    store_offsets = with_offsets(store_totals, ["store"], "store_total")
    store_cumulative = with_running_measures(
        paid_tickets, ["store"], ["row_id"], within_store=RunningSum(amount)
    )
    global_cumulative = lookup_join(store_cumulative, store_offsets, ["store"]).select(
        *columns,
        (F.col("offset") + F.col("within_store"))
        .cast(money.TOTAL_TYPE)
        .alias("running_total"),
    )
    hits = count_points_up_to(running_total) - count_points_up_to(
        running_total - amount
    )
    return global_cumulative.withColumn("hits", hits).filter("hits > 0")
