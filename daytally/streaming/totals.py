"""Streaming totals per store-day and the alerts derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.functions import money
from daytally.operators.columns import where_parsed, filter_valid_store_day
from daytally.operators.joins import flag_membership
from daytally.operators.totals import merge_partial_totals, side_total, union_sides
from daytally.rules import RULES, STORE_DAY, Rules
from daytally.sinks.store import DELETED_COLUMN, Batch, Store, StoredTable
from daytally.sources import csv_files, typed
from daytally.sources.layouts import TICKET_CSV
from daytally.streaming.runner import start_stream

TICKETS = StoredTable("tickets")
CHANNEL_TOTALS = StoredTable("channel_totals", keys=STORE_DAY)
PLATFORM_TOTALS = StoredTable(
    "platform_totals", keys=("store", "store_name", "business_date")
)
LEDGER_ALERTS = StoredTable("ledger_alerts", keys=STORE_DAY)


def ingest_ticket_files(
    files: DataFrame, store: Store, rules: Rules = RULES, every: str | None = None
) -> StreamingQuery:
    """Append each new file's tickets to ``TICKETS`` and incrementally update ``CHANNEL_TOTALS``.

    A file never spans micro-batches, so distinct file counts are additive across batches.
    """

    def process_batch(tickets: DataFrame, batch: Batch) -> None:
        channel_tickets = filter_valid_store_day(
            batch.write(TICKETS, tickets).filter("is_channel")
        )
        batch_totals = channel_tickets.groupBy(*STORE_DAY).agg(
            F.count("*").alias("n_tickets"),
            F.count_distinct("file_id").alias("n_files"),
            money.total("amount").alias("pos_total"),
        )
        stored_totals = store.read_touched(
            CHANNEL_TOTALS, channel_tickets, STORE_DAY, like=batch_totals
        )
        batch.write(
            CHANNEL_TOTALS,
            merge_partial_totals(stored_totals.unionByName(batch_totals), STORE_DAY),
        )

    tickets = typed.tickets(
        csv_files.read_records(files, TICKET_CSV, footer_rows=1), rules
    )
    return start_stream(tickets, store, [TICKETS, CHANNEL_TOTALS], process_batch, every)


def track_platform_totals(
    order_rows: DataFrame,
    registry: DataFrame,
    store: Store,
    rules: Rules = RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert totals into ``PLATFORM_TOTALS``. Names missing from the registry get a null store.

    Orders are aggregated by store name before the registry join, so the join sees one row per
    name and day and is not skewed by high-volume restaurants.
    """

    def process_batch(updated_totals: DataFrame, batch: Batch) -> None:
        mapped_totals = typed.map_stores(updated_totals, registry, "left")
        batch.write(
            PLATFORM_TOTALS, merge_partial_totals(mapped_totals, PLATFORM_TOTALS.keys)
        )

    is_active = F.col("is_active")
    orders = where_parsed(
        typed.english_orders(order_rows, rules), F.isnotnull("business_date")
    )
    totals_by_name = orders.groupBy("store_name", "business_date").agg(
        F.count_if(is_active).alias("n_active"),
        F.count_if(~is_active).alias("n_cancelled"),
        money.total_if(is_active, "amount").alias("platform_total"),
    )
    return start_stream(totals_by_name, store, [PLATFORM_TOTALS], process_batch, every)


def track_ledger_alerts(
    ledger_rows: DataFrame,
    till_rows: DataFrame,
    store: Store,
    rules: Rules = RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``LEDGER_ALERTS``: store-days whose postings and sales differ, rounded to cents."""

    def process_batch(updated_balances: DataFrame, batch: Batch) -> None:
        existing_alerts = store.read_touched(LEDGER_ALERTS, updated_balances, STORE_DAY)
        flagged = flag_membership(
            updated_balances, existing_alerts, STORE_DAY, "was_open"
        )
        alert_changes = flagged.filter(~F.col(DELETED_COLUMN) | F.col("was_open"))
        batch.write(LEDGER_ALERTS, alert_changes.drop("was_open"))

    transactions = union_sides(
        [*STORE_DAY, "amount", "exported_at"],
        ledger=typed.ledger_entries(ledger_rows, rules).filter("is_posting"),
        pos=typed.till_orders(till_rows, rules).filter("is_sale"),
    )
    totals = (
        filter_valid_store_day(transactions)
        .groupBy(*STORE_DAY)
        .agg(
            side_total("ledger"),
            side_total("pos"),
            F.max("exported_at").alias("last_export"),
        )
    )
    gap = money.round_money(
        money.amount_difference("ledger_total", "pos_total", money.TOTAL_TYPE)
    )
    balances = totals.select(
        *STORE_DAY,
        "ledger_total",
        "pos_total",
        gap.alias("gap"),
        F.col("last_export").alias("last_exported_at"),
        (gap == 0).alias(DELETED_COLUMN),
    )
    return start_stream(balances, store, [LEDGER_ALERTS], process_batch, every)


def open_alerts(store: Store) -> DataFrame:
    """Return the ledger alerts that are still unresolved."""
    return store.read(LEDGER_ALERTS).drop(DELETED_COLUMN)
