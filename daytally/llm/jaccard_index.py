"""Inverted index and cost-based probe selection for the Jaccard similarity join.

All functions take ``texts`` with ``doc_id`` and a binary ``text``.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.batches import map_numeric_rows
from daytally.llm.pigeonhole import SimilarityConfig
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import broadcast_if_small
from daytally.scratch import materialize


def find_candidate_texts(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts that may have a match, with their ``lowest_band`` and ``highest_band``.

    A set cannot match in a size band if its unshared segment signatures outnumber its allowed
    differences. This prunes most of a corpus before any deletion signatures are generated.

    Args:
        sets: The representative ``doc_id`` of each distinct set, and its ``allowances``: the
            maximum number of differences from a matching set in each of its bands.
    """

    def generate_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashes = similarity.hashed(text)
            set_hash = int(hashes.view(np.int64).sum())
            for band in similarity.bands(len(hashes)) if len(hashes) else ():
                _, signatures = similarity.partition(hashes, band)
                yield signatures.view(np.int64), band, doc_id, set_hash

    schema = "signature long, band int, doc_id long, whole_set long"
    unshared_counts = (
        map_numeric_rows(texts, generate_signatures, schema)
        .groupBy("signature", "band")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.min("whole_set") == F.max("whole_set")).alias("is_unshared"),
        )
        .filter("is_unshared")
        .groupBy("doc_id", "band")
        .agg(F.count("*").alias("unshared"))
    )
    candidate_bands = (
        sets.select("doc_id", F.inline("allowances"))
        .join(unshared_counts, ["doc_id", "band"], "left")
        .filter("coalesce(unshared, 0) <= differences")
        .groupBy("doc_id")
        .agg(F.min("band").alias("lowest_band"), F.max("band").alias("highest_band"))
    )
    return texts.join(
        broadcast_if_small(materialize(candidate_bands, "bands")), "doc_id"
    )


def build_postings(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the index and probe postings from the output of :func:`find_candidate_texts`.

    For any two matching sets, the smaller probes a bucket in which the other is indexed; at equal
    sizes both do. Rows have ``bucket``, ``doc_id``, ``is_probe`` and ``centrality``, which counts
    how often other sets share a segment signature with this one.
    """
    entries = _build_index_entries(texts, similarity)
    posting_list_sizes = (
        entries.groupBy("signature")
        .agg(
            F.count_if(~F.col("is_deletion")).alias("subsets"),
            F.count_if("is_deletion").alias("deletions"),
        )
        .filter("subsets > 0 AND subsets + deletions > 1")
    )
    agreements = F.when(F.col("is_deletion"), 0).otherwise(F.col("subsets") - 1)
    shared_entries = (
        lookup_join(entries, posting_list_sizes, ["signature"], "inner")
        .withColumn("agreements", agreements)
        .withColumn(
            "centrality", F.sum("agreements").over(Window.partitionBy("doc_id"))
        )
    )
    shared_entries = materialize(shared_entries, "entries")
    # Subsets are indexed by their signature, and deletions by its bitwise complement.
    bucket = F.when(F.col("is_deletion"), F.bitwise_not("signature")).otherwise(
        F.col("signature")
    )
    indexed = shared_entries.select(bucket.alias("bucket"), "doc_id", "centrality")
    return indexed.withColumn("is_probe", F.lit(False)).unionByName(
        _select_cheapest_probes(shared_entries.filter("spare >= 0")).withColumn(
            "is_probe", F.lit(True)
        )
    )


def _build_index_entries(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Generate signatures for each segment's subset and its one-deletion neighbours.

    ``spare`` is the number of probe steps that the set can skip, or -1 outside its own band, where
    it is indexed but does not probe.
    """

    def generate_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, lowest_band, highest_band in rows:
            hashes = similarity.hashed(text)
            required_steps = similarity.most_differences(len(hashes)) + 1
            for band in similarity.bands(len(hashes)):
                if not lowest_band <= band <= highest_band:
                    continue
                segments, signatures = similarity.partition(hashes, band)
                spare_steps = (
                    2 * len(signatures) - required_steps if len(hashes) <= band else -1
                )
                yield signatures.view(np.int64), np.arange(
                    len(signatures)
                ), False, doc_id, spare_steps
                yield (signatures[segments] - hashes).view(
                    np.int64
                ), segments, True, doc_id, spare_steps

    return map_numeric_rows(
        texts.select("doc_id", "text", "lowest_band", "highest_band"),
        generate_entries,
        "signature long, segment long, is_deletion boolean, doc_id long, spare long",
    )


def _select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """Select up to two probe steps per segment, skipping those with the longest posting lists.

    Step 1 finds equal subsets, and step 2 finds subsets that differ by one shingle. Each step that
    misses a set implies one more difference from it. Segments without entries have zero cost and
    always count as probed.
    """
    signature = F.col("signature")
    is_deletion = F.col("is_deletion")
    n_neighbours = F.when(is_deletion, F.col("subsets")).otherwise(F.col("deletions"))
    neighbour_bucket = F.when(is_deletion, signature).otherwise(
        F.bitwise_not(signature)
    )
    segment_costs = (
        entries.repartition("doc_id")
        .groupBy("doc_id", "centrality", "spare", "segment")
        .agg(
            F.struct(
                F.lit(1).alias("step"),
                F.sum("agreements").alias("cost"),
                F.collect_list(F.when(F.col("agreements") > 0, signature)).alias(
                    "buckets"
                ),
            ).alias("first"),
            # Step 2 is only valid together with step 1, so its cost must never be lower.
            F.struct(
                F.lit(2).alias("step"),
                F.greatest(F.sum("agreements"), F.sum(n_neighbours)).alias("cost"),
                F.collect_list(F.when(n_neighbours > 0, neighbour_bucket)).alias(
                    "buckets"
                ),
            ).alias("second"),
        )
    )
    by_cost_desc = Window.partitionBy("doc_id").orderBy(
        F.desc("cost"), "segment", F.desc("step")
    )
    return (
        segment_costs.select("*", F.inline(F.array("first", "second")))
        .withColumn("place", F.row_number().over(by_cost_desc))
        .filter("place > spare")
        .select(F.explode("buckets").alias("bucket"), "doc_id", "centrality")
    )
