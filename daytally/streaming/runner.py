"""Write each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daytally.scratch import cached, short_lived_scratch
from daytally.sinks.store import Batch, Store, StoredTable


def start_stream(
    stream: DataFrame,
    store: Store,
    tables: Sequence[StoredTable],
    process_batch: Callable[[DataFrame, Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` to write each micro-batch to ``tables``.

    The checkpoint is kept in the store, so a restarted query resumes from it. Spark then replays
    any unfinished micro-batch, which is skipped if the store has already committed it.

    Args:
        every: A trigger interval such as ``"1 minute"`` to keep the query running. By default the
            query processes all available data and then stops.
    """

    def process_batch_once(batch_df: DataFrame, epoch_id: int) -> None:
        batch_label = f"epoch-{epoch_id}"
        if store.has_batch(batch_label):
            # Spark saves the state of an aggregation only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df), short_lived_scratch(store.spark), store.batch(
            batch_label
        ) as batch:
            process_batch(batch_df, batch)
        store.compact_if_due(*tables)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
        .start()
    )
