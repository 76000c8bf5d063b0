"""Streaming jobs that read only platform orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.functions.times import business_date
from daytally.operators.columns import all_not_null, where_parsed
from daytally.operators.joins import lookup_join, anti_join
from daytally.plans.orders import BURST_PAUSE_SECONDS, sessionize_cancellations
from daytally.rules import RULES, Rules
from daytally.scratch import materialize
from daytally.sinks.store import DELETED_COLUMN, Batch, Store, StoredTable
from daytally.sources import typed
from daytally.streaming.runner import start_stream

DISTINCT_STATES = StoredTable("distinct_states")
WITHOUT_ORDER_ID = StoredTable("without_order_id")
CANCELLATIONS = StoredTable("cancellations")
# Each cancellation session is stored under every date on which a new row could fall into it.
RUNS = StoredTable("runs", keys=("store_name", "business_date", "first_ts"))

_STATE_COLUMNS = ("order_id", "store", "order_ts", "status", "amount", "business_date")
_NAME_DAY_KEYS = ("store_name", "business_date")
_PAUSE_INTERVAL = f"INTERVAL {BURST_PAUSE_SECONDS} SECONDS"


def pass_distinct_states(
    order_rows: DataFrame, store: Store, rules: Rules = RULES, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated Spanish order states to ``DISTINCT_STATES``, with no lateness limit.

    New rows are deduplicated against the stored table. Streaming deduplication would keep a second
    copy of it in state indefinitely, and shuffle all duplicates of a hot key to one task.
    """

    def process_batch(orders: DataFrame, batch: Batch) -> None:
        has_id = F.col("order_id").isNotNull()
        states = orders.filter(has_id).select(*_STATE_COLUMNS).distinct()
        existing_states = store.read_touched(
            DISTINCT_STATES, states, ["order_id", "business_date"]
        )
        batch.write(
            DISTINCT_STATES,
            anti_join(states, existing_states, _STATE_COLUMNS, nulls_match=True),
        )
        batch.write(WITHOUT_ORDER_ID, orders.filter(~has_id))

    stream = typed.spanish_orders(order_rows, rules).select("row_id", *_STATE_COLUMNS)
    return start_stream(
        stream, store, [DISTINCT_STATES, WITHOUT_ORDER_ID], process_batch, every
    )


def distinct_states(store: Store) -> DataFrame:
    """Return the distinct order states written so far."""
    return store.read(DISTINCT_STATES).drop("business_date")


def track_cancellation_bursts(
    order_rows: DataFrame, store: Store, rules: Rules = RULES, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize cancelled English orders into ``RUNS``, read by :func:`bursts`.

    A late row can merge two sessions, so sessions within an hour of a new row are recomputed. Only
    the dates of those sessions are read.
    """

    def process_batch(cancelled_orders: DataFrame, batch: Batch) -> None:
        new_rows = batch.write(CANCELLATIONS, cancelled_orders)
        candidate_sessions = store.read_touched(
            RUNS,
            new_rows,
            _NAME_DAY_KEYS,
            like=_explode_by_day(sessionize_cancellations(new_rows)),
        )
        within_session_gap = F.expr(
            f"order_ts BETWEEN first_ts - {_PAUSE_INTERVAL} AND last_ts + {_PAUSE_INTERVAL}"
        )
        stale_sessions = lookup_join(
            new_rows,
            candidate_sessions,
            _NAME_DAY_KEYS,
            "inner",
            condition=within_session_gap,
        )
        stale_sessions = stale_sessions.drop(
            "order_id", "order_ts", "business_date", DELETED_COLUMN
        ).distinct()
        stale_sessions = materialize(
            _explode_by_day(stale_sessions, deleted=True), "touched"
        )
        candidate_rows = store.read_touched(
            CANCELLATIONS, stale_sessions, _NAME_DAY_KEYS, like=new_rows
        )
        existing_rows = lookup_join(
            candidate_rows,
            stale_sessions,
            _NAME_DAY_KEYS,
            "left_semi",
            condition=within_session_gap,
        )
        batch.write(
            RUNS,
            _explode_by_day(
                sessionize_cancellations(existing_rows.unionByName(new_rows))
            ).unionByName(stale_sessions),
        )

    cancelled_orders = typed.english_orders(order_rows, rules).filter("NOT is_active")
    valid_orders = where_parsed(
        cancelled_orders, all_not_null(["store_name", "order_ts"])
    )
    stream = valid_orders.select(*_NAME_DAY_KEYS, "order_id", "order_ts")
    return start_stream(stream, store, [CANCELLATIONS, RUNS], process_batch, every)


def bursts(store: Store, min_orders: int = 2) -> DataFrame:
    """Return the current cancellation sessions with at least ``min_orders`` distinct orders."""
    sessions = store.read(
        RUNS, where=F.col("business_date") == business_date(F.col("first_ts"))
    )
    return sessions.filter(F.col("n_orders") >= min_orders).drop(
        "business_date", DELETED_COLUMN
    )


def _explode_by_day(sessions: DataFrame, deleted: bool = False) -> DataFrame:
    dates = F.expr(
        f"sequence(date(first_ts - {_PAUSE_INTERVAL}), date(last_ts + {_PAUSE_INTERVAL}))"
    )
    return sessions.select(
        "*",
        F.explode(dates).alias("business_date"),
        F.lit(deleted).alias(DELETED_COLUMN),
    )
