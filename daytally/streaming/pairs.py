"""Streaming jobs that match POS rows to platform orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.operators.columns import all_not_null, union_by_name, where_parsed
from daytally.plans import two_way
from daytally.plans.citations import join_references_within_window
from daytally.rules import RULES, STORE_DAY, Rules
from daytally.scratch import materialize
from daytally.sinks.store import DELETED_COLUMN, Batch, Store, StoredTable
from daytally.sources import typed
from daytally.streaming.runner import start_stream

ARRIVALS = StoredTable("arrivals")
WITHOUT_STORE_DAY = StoredTable("without_store_day")
PAIRS = StoredTable("pairs", keys=STORE_DAY)
CITATIONS = StoredTable("citations")
UNMATCHED_SALES = StoredTable("unbacked_sales", keys=("pos_row_id",))

_IS_POS = "side = 'pos'"
_IS_PLATFORM = "side = 'platform'"


def _union_streams(pos: DataFrame, platform: DataFrame) -> DataFrame:
    return union_by_name(
        [
            pos.withColumn("side", F.lit("pos")),
            platform.withColumn("side", F.lit("platform")),
        ]
    )


def track_ranked_pairs(
    ticket_lines: DataFrame,
    order_rows: DataFrame,
    store: Store,
    rules: Rules = RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the two-way ``PAIRS``. A ticket file must arrive in one micro-batch.

    One late row can change the ranks of its whole store-day, so every store-day affected by a
    micro-batch is recomputed from all of its rows.
    """
    common_cols = ["row_id", *STORE_DAY, "amount"]
    output_cols = [
        *STORE_DAY,
        "seq",
        "pos_row_id",
        "platform_row_id",
        "difference",
        "verdict",
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        tickets = typed.drop_footers(batch_df.filter(_IS_POS)).filter("is_channel")
        eligible_rows = tickets.unionByName(batch_df.filter(_IS_PLATFORM)).drop(
            *typed.TICKET_FILE_KEYS
        )
        batch.write(WITHOUT_STORE_DAY, eligible_rows.filter(~all_not_null(STORE_DAY)))
        new_rows = batch.write(ARRIVALS, eligible_rows.filter(all_not_null(STORE_DAY)))
        affected_rows = store.read_touched(ARRIVALS, new_rows, STORE_DAY).unionByName(
            new_rows
        )
        pairs = two_way.build_ranked_pairs(
            affected_rows.filter(_IS_POS),
            affected_rows.filter(_IS_PLATFORM),
            rules.tolerance,
        )
        batch.write(PAIRS, pairs.select(*output_cols))

    stream = _union_streams(
        typed.tickets(ticket_lines, rules).select(
            *common_cols, *typed.TICKET_FILE_KEYS, "is_channel"
        ),
        typed.spanish_orders(order_rows, rules)
        .filter("is_active")
        .select(*common_cols, "is_active"),
    )
    return start_stream(
        stream, store, [ARRIVALS, WITHOUT_STORE_DAY, PAIRS], process_batch, every
    )


def track_citations(
    till_rows: DataFrame,
    order_rows: DataFrame,
    store: Store,
    rules: Rules = RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Join each sale to the order it references, appending to ``CITATIONS`` once both have arrived.

    A sale without a match is written to ``UNMATCHED_SALES``, and is deleted from that table when a
    late-arriving order matches it.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_rows = batch.write(ARRIVALS, batch_df)
        existing_rows = store.read_touched(
            ARRIVALS, new_rows, ["order_id"], days_apart=1
        )
        new_sales, existing_sales = (
            df.filter(_IS_POS).withColumnRenamed("order_id", "comment_ref")
            for df in (new_rows, existing_rows)
        )
        all_orders = existing_rows.unionByName(new_rows).filter(_IS_PLATFORM)
        joined_new_sales = materialize(
            join_references_within_window(new_sales, all_orders, "left"), "new"
        )
        late_matches = join_references_within_window(
            existing_sales, new_rows.filter(_IS_PLATFORM), "inner"
        )
        late_matches = materialize(late_matches, "late")
        is_match = F.col("platform_row_id").isNotNull()
        batch.write(
            CITATIONS, joined_new_sales.filter(is_match).unionByName(late_matches)
        )
        changes = joined_new_sales.filter(~is_match).unionByName(late_matches)
        sale_cols = ["pos_row_id", "store", "comment_ref"]
        batch.write(
            UNMATCHED_SALES,
            changes.select(*sale_cols, is_match.alias(DELETED_COLUMN)).distinct(),
        )

    sales = typed.till_orders(till_rows, rules).filter("is_sale")
    common_cols = ["row_id", "order_ts", "business_date"]
    stream = _union_streams(
        sales.select(*common_cols, F.col("comment_ref").alias("order_id"), "store"),
        typed.english_orders(order_rows, rules).select(
            *common_cols, "order_id", "status"
        ),
    )
    valid_stream = where_parsed(stream, all_not_null(["order_id", "order_ts"]))
    return start_stream(
        valid_stream,
        store,
        [ARRIVALS, CITATIONS, UNMATCHED_SALES],
        process_batch,
        every,
    )


def citation_results(store: Store) -> DataFrame:
    """Return all matches so far, together with the sales that are still unmatched."""
    return union_by_name(
        [store.read(CITATIONS), store.read(UNMATCHED_SALES).drop(DELETED_COLUMN)]
    )
