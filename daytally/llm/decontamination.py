"""Detect documents that contain a benchmark item, even with its sentences reordered.

Each task looks up its documents' word n-grams in a seed index of the benchmark, then runs greedy
string tiling on the pairs that share enough seeds. The corpus is never shuffled. The benchmark is
broadcast in blocks of bounded size, with one corpus scan per block.

Null and empty texts never match, nor do items shorter than the minimum tile length. Rows with the
same ``doc_id``, including null, are flagged and dropped together. Other columns are not read. An
empty benchmark flags no documents, and an empty corpus produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import batch_by_weight, map_rows
from daytally.llm.expressions import null_to_empty
from daytally.llm.tiling import SeedIndex, find_greedy_tiles, tokenize_and_hash
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import broadcast_if_small
from daytally.scratch import materialize

_OVERLAPS_SCHEMA = (
    "doc_id long, item_id long, coverage double,"
    " tiles array<struct<item_start long, doc_start long, length long>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Settings for deciding whether a document contains a benchmark item.

    Attributes:
        tile_words: Minimum number of consecutive matching words in a tile.
        coverage: Minimum fraction of the item's words that tiles must cover.
        least_words: Minimum number of covered words; shorter items must be fully covered.
        block_chars: Approximate size of each broadcast benchmark block, in characters.
    """

    tile_words: int = 4
    coverage: float = 0.5
    least_words: int = 8
    block_chars: int = 16_000_000


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per matching document row and benchmark item, with ``coverage`` and ``tiles``.

    Args:
        benchmark: DataFrame with an integer ``item_id`` and a ``text`` column.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    items = benchmark.select("item_id", null_to_empty("text")).toLocalIterator()
    blocks = batch_by_weight(
        map(tuple, items), config.block_chars, lambda item: len(item[1]) + 32
    )
    overlap_dfs = [_find_block_overlaps(texts, block, config) for block in blocks]
    return reduce(
        DataFrame.union,
        overlap_dfs or [docs.sparkSession.createDataFrame([], _OVERLAPS_SCHEMA)],
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best overlap, if any, for each row.

    The best overlap has the highest ``coverage``, with ties broken by the smallest ``item_id``.
    """
    best_overlap = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles"))
    doc_overlaps = (
        find_overlaps(docs, benchmark, config)
        .groupBy("doc_id", "item_id")
        .agg(best_overlap.alias("best"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.min("best").alias("best"))
    )
    return lookup_join(
        docs.select("doc_id"), doc_overlaps, ["doc_id"], nulls_match=True
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item and return the remaining rows unchanged."""
    contaminated_ids = (
        find_overlaps(docs, benchmark, config).select("doc_id").distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"])
    return docs.join(broadcast_if_small(contaminated_ids), join_condition, "left_anti")


def _find_block_overlaps(
    texts: DataFrame, block: list[tuple], config: TilingConfig
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        [(item_id, tokenize_and_hash(text)) for item_id, text in block]
    )

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        item_ids, items = zip(*broadcast_items.value)
        index = SeedIndex(items, config.tile_words)
        lengths = np.array([len(item) for item in items])
        min_covered = np.maximum(
            config.coverage * lengths, np.minimum(config.least_words, lengths)
        )
        for doc_id, text in rows:
            doc_hashes = tokenize_and_hash(text)
            candidates, max_covered = index.seeded_words(doc_hashes)
            for item_idx in candidates[max_covered >= min_covered[candidates]]:
                tiles = find_greedy_tiles(
                    items[item_idx], doc_hashes, config.tile_words
                )
                covered = sum(length for _, _, length in tiles)
                if covered >= min_covered[item_idx]:
                    yield doc_id, item_ids[item_idx], covered / len(
                        items[item_idx]
                    ), sorted(tiles)

    try:
        return materialize(
            map_rows(texts, match_partition, _OVERLAPS_SCHEMA), "overlaps"
        )
    finally:
        broadcast_items.destroy()
