"""Pack documents into fixed-length training sequences with little padding.

Packing is planned on the histogram of chunk lengths, whose size does not depend on the corpus. See
Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.batches import map_rows
from daytally.llm.expressions import collection_literal, null_to_empty
from daytally.llm.tokenization import Encoder
from daytally.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Rank chunks in about this many equal-sized buckets, so a common length is not sorted by one task.
_RANK_BUCKETS = 65_536


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, given as ordered ``(chunk length, count)`` pairs."""

    tokens: int
    contents: tuple[tuple[int, int], ...]
    copies: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into full chunks and a remainder.

    A null or empty text yields only ``eos_id``. Every row is processed, including duplicates and
    rows without ``doc_id``. Other columns are not read.

    Returns:
        ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens``
        and ``ids``, encoded as little-endian unsigned 32-bit integers.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def generate_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = None
        for doc_id, text in rows:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids = np.append(encoder.ids(text), eos_id).astype(_TOKEN_ID_DTYPE)
            for start in range(0, len(ids), capacity):
                chunk = ids[start : start + capacity]
                yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    return map_rows(
        docs.select("doc_id", null_to_empty("text").alias("text")),
        generate_chunks,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks of equal length are ordered deterministically from ``doc_id`` and ``start``, so the
    result does not depend on partitioning. Duplicate rows are packed separately. Other columns pass
    through regardless of their names, and empty input gives an empty result.

    Raises:
        ValueError: If a ``length`` is null or not between 1 and ``capacity``.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    length = F.col("length")
    histogram = dict(
        chunks.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    fields = "length long, first_rank long, places long, each long, sequence long, offset long"
    runs = collection_literal(
        list(_runs(plan_patterns(histogram, capacity))), f"array<struct<{fields}>>"
    )
    # Safe to broadcast: at most three patterns per length, each with under sqrt(2 * capacity) lengths.
    runs = F.broadcast(
        chunks.sparkSession.range(1, numPartitions=1).select(F.inline(runs))
    )
    return (
        _rank_within_length(chunks, histogram, capacity)
        .join(runs, "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < places")
        .selectExpr(
            "piece.*",
            "sequence + place DIV each AS sequence_id",
            "offset + place % each * length AS offset",
        )
    )


def build_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    padded = F.rpad(ids, capacity * _TOKEN_ID_DTYPE.itemsize, padding)
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.when(F.bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan a shortest-pack-first packing: add chunks, longest first, to the emptiest sequences.

    Sequences with the same pattern are extended together, so runtime does not grow with the counts.
    """
    patterns: list[PackingPattern] = []

    def push_pattern(
        tokens: int, contents: tuple, length: int, per_sequence: int, copies: int
    ) -> None:
        if per_sequence and copies:
            extended = dict(contents)
            extended[length] = extended.get(length, 0) + per_sequence
            pattern = PackingPattern(
                tokens + per_sequence * length, tuple(extended.items()), copies
            )
            heapq.heappush(patterns, pattern)

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.copies)
            if n_assigned < shortest.copies:
                heapq.heappush(
                    patterns, shortest._replace(copies=shortest.copies - n_assigned)
                )
            push_pattern(shortest.tokens, shortest.contents, length, 1, n_assigned)
            remaining -= n_assigned
        max_per_sequence = capacity // length
        push_pattern(0, (), length, max_per_sequence, remaining // max_per_sequence)
        push_pattern(0, (), length, remaining % max_per_sequence, 1)
    return sorted(patterns, reverse=True)


def _runs(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the contiguous range of chunk ranks assigned to each length in each pattern."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.contents:
            first_rank = next_rank.get(length, 0)
            n_chunks = per_sequence * pattern.copies
            yield {
                "length": length,
                "first_rank": first_rank,
                "places": n_chunks,
                "each": per_sequence,
                "sequence": sequence_id,
                "offset": offset,
            }
            next_rank[length] = first_rank + n_chunks
            offset += per_sequence * length
        sequence_id += pattern.copies


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return each chunk as a ``piece`` struct, with its ``length`` and 0-based ``rank`` per length."""
    rows_per_bucket = max(32, sum(histogram.values()) // _RANK_BUCKETS)
    buckets_per_length = [
        1 + histogram.get(length, 0) // rows_per_bucket
        for length in range(capacity + 1)
    ]
    bucket = F.pmod(
        F.xxhash64("doc_id", "start"),
        collection_literal(buckets_per_length, "array<long>")[F.col("length")],
    )
    bucketed = chunks.select(
        F.struct("*").alias("piece"), "length", bucket.alias("lane")
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = bucketed.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "piece.doc_id", "piece.start"
    )
    # The broadcast size is bounded by ``_RANK_BUCKETS`` and ``capacity``.
    return bucketed.join(F.broadcast(bucket_offsets), ["length", "lane"]).select(
        "piece",
        "length",
        (F.col("before") + F.row_number().over(bucket_window) - 1).alias("rank"),
    )
