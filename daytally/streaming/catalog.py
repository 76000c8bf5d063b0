"""Catalog of the streaming jobs that run on a data directory, with their inputs and results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daytally.sinks.store import Store
from daytally.sources import tables
from daytally.sources.exports import Exports
from daytally.streaming import orders, pairs, totals


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its streaming (``followed``) and static (``fixed``) input tables."""

    track: Callable[..., StreamingQuery]
    result: Callable[[Store], DataFrame]
    followed: Sequence[tables.Table]
    fixed: Sequence[tables.Table] = ()

    def start(
        self, exports: Exports, store: Store, every: str | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it if the store has its checkpoint."""
        inputs = [*map(exports.stream, self.followed), *map(exports.raw, self.fixed)]
        return self.track(*inputs, store, exports.rules, every)


TICKET_FILES = StreamJob(
    totals.ingest_ticket_files,
    lambda store: store.read(totals.CHANNEL_TOTALS),
    [tables.CSV_FILES],
)
PLATFORM_TOTALS = StreamJob(
    totals.track_platform_totals,
    lambda store: store.read(totals.PLATFORM_TOTALS),
    [tables.PLATFORM_ORDERS_EN],
    fixed=[tables.STORE_REGISTRY],
)
LEDGER_ALERTS = StreamJob(
    totals.track_ledger_alerts,
    totals.open_alerts,
    [tables.LEDGER_ENTRIES, tables.POS_ORDERS],
)
RANKED_PAIRS = StreamJob(
    pairs.track_ranked_pairs,
    lambda store: store.read(pairs.PAIRS),
    [tables.POS_TICKETS, tables.PLATFORM_ORDERS_ES],
)
CITATIONS = StreamJob(
    pairs.track_citations,
    pairs.citation_results,
    [tables.POS_ORDERS, tables.PLATFORM_ORDERS_EN],
)
DISTINCT_STATES = StreamJob(
    orders.pass_distinct_states,
    orders.distinct_states,
    [tables.PLATFORM_ORDERS_ES],
)
CANCELLATION_BURSTS = StreamJob(
    orders.track_cancellation_bursts,
    orders.bursts,
    [tables.PLATFORM_ORDERS_EN],
)

STREAMS = {
    "ticket-files": TICKET_FILES,
    "platform-totals": PLATFORM_TOTALS,
    "ledger-alerts": LEDGER_ALERTS,
    "ranked-pairs": RANKED_PAIRS,
    "citations": CITATIONS,
    "distinct-states": DISTINCT_STATES,
    "cancellation-bursts": CANCELLATION_BURSTS,
}
