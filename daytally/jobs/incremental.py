"""Incremental jobs that merge each delivery into stored results.

Each job reads only the files that may contain the delivery's keys, writes only the keys that it
changes, and periodically compacts its store. To recover from an interruption, rerun the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.columns import prefix_columns
from daytally.operators.joins import lookup_join, anti_join
from daytally.operators.totals import merge_partial_totals
from daytally.plans import two_way
from daytally.plans import orders as order_plans
from daytally.rules import STORE_DAY
from daytally.scratch import cached, materialize
from daytally.sinks.store import Store, StoredTable

ORDER_STATES = StoredTable("order_states", keys=("order_id",), sorted_by="order_id")
WITHOUT_ORDER_ID = StoredTable("without_order_id", keys=("row_id",))

ORDER_SNAPSHOTS = StoredTable("sightings", sorted_by="order_id")
ORDER_HISTORY = StoredTable("order_history", keys=("order_id",))

DAILY_TOTALS = StoredTable("daily_totals", keys=STORE_DAY)
SUMMARY = StoredTable("summary", keys=STORE_DAY)
RESTATEMENTS = StoredTable("restatements")


def upsert_orders(orders: DataFrame, store: Store) -> None:
    """Upsert English orders into ``ORDER_STATES``. An older export never overwrites a newer one."""
    has_id = F.col("order_id").isNotNull()
    incoming = order_plans.to_order_states(orders.filter(has_id))
    existing = store.read_touched(ORDER_STATES, incoming, ["order_id"])
    with store.batch("merge") as batch:
        batch.write(
            ORDER_STATES, order_plans.merge_states(existing.unionByName(incoming))
        )
        batch.write(WITHOUT_ORDER_ID, orders.filter(~has_id))
    store.compact_if_due(ORDER_STATES, WITHOUT_ORDER_ID)


def update_order_history(orders: DataFrame, store: Store) -> None:
    """Merge Spanish orders into ``ORDER_HISTORY``.

    Every snapshot of an order is retained, so an out-of-order export still splits the correct
    version. Reprocessing snapshots that are already stored has no effect.
    """
    incoming = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id", "exported_at", "row_id", "status", "amount"
    )
    existing = store.read_touched(ORDER_SNAPSHOTS, incoming, ["order_id"])
    with cached(existing), store.batch("merge") as batch:
        new_snapshots = anti_join(
            incoming, existing, ["order_id", "exported_at", "row_id"]
        )
        inserted = batch.write(ORDER_SNAPSHOTS, new_snapshots)
        batch.write(
            ORDER_HISTORY,
            order_plans.build_status_history(existing.unionByName(inserted)),
        )
    store.compact_if_due(ORDER_SNAPSHOTS, ORDER_HISTORY)


def refresh_summary(
    tickets: DataFrame, orders: DataFrame, store: Store, delivery_id: str
) -> DataFrame:
    """Add a delivery's new rows to the stored two-way ``SUMMARY`` and return the restatements.

    Unrounded totals are also stored, so earlier rows are never reread. ``delivery_id`` is the
    idempotency key: a delivery that has already been applied is skipped.
    """
    if not store.has_batch(delivery_id):
        delta = materialize(two_way.compute_daily_totals(tickets, orders), "added")
        old_totals = store.read_touched(DAILY_TOTALS, delta, STORE_DAY)
        with store.batch(delivery_id) as batch:
            new_totals = batch.write(
                DAILY_TOTALS,
                merge_partial_totals(old_totals.unionByName(delta), STORE_DAY),
            )
            batch.write(SUMMARY, two_way.summary(new_totals))
            changes = _compute_restatements(old_totals, new_totals).withColumn(
                "delivery", F.lit(delivery_id)
            )
            batch.write(RESTATEMENTS, changes)
        store.compact_if_due(DAILY_TOTALS, SUMMARY, RESTATEMENTS)
    return (
        store.read(RESTATEMENTS)
        .filter(F.col("delivery") == delivery_id)
        .drop("delivery")
    )


def _compute_restatements(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    total_cols = ["pos_total", "platform_total"]
    old, new = (
        two_way.summary(df).select(*STORE_DAY, *total_cols)
        for df in (old_totals, new_totals)
    )
    action = F.when(F.col("old_pos_total").isNull(), "inserted").otherwise("restated")
    return (
        lookup_join(new, prefix_columns(old, "old", STORE_DAY), STORE_DAY)
        .filter(
            "NOT (old_pos_total <=> pos_total AND old_platform_total <=> platform_total)"
        )
        .select(
            *STORE_DAY,
            action.alias("action"),
            "old_pos_total",
            "old_platform_total",
            *total_cols
        )
    )
