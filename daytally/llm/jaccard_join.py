"""Exact Jaccard self-join on word shingles, and near-duplicate clustering of its matches.

Documents with identical shingle sets are collapsed before the join. Candidate pairs come from a
pigeonhole index, which has no false negatives, and every match is verified on the unhashed shingles.

Null texts and texts without words have empty sets and never match. Rows without ``doc_id`` are
ignored. Rows that share a ``doc_id`` are deduplicated, keeping the lexicographically greatest text.
Other columns are not read, and empty input gives an empty result.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm import jaccard_index
from daytally.llm.batches import map_rows
from daytally.llm.expressions import null_to_empty
from daytally.llm.pigeonhole import (
    SKETCH_WORDS,
    SimilarityConfig,
    compute_parity_sketch,
    compute_set_digest,
)
from daytally.operators.components import find_component_roots
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import broadcast_if_small
from daytally.scratch import materialize, materialize_with_cleanup

# Skewed buckets are salted into tiles of about this many probes by this many indexed sets.
_TILE_SIDE = 4096
# Only affects evaluation order: other candidates are checked later, unless already connected.
_MAX_INITIAL_CENTRES = 2
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]


def components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Pairs that are already known to be connected are skipped, so a cluster of near duplicates costs
    about two comparisons per member.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    """

    def compute_components() -> DataFrame:
        members, candidate_texts, postings = _build_index(docs, similarity)
        centre_pairs = materialize(_find_centre_pairs(postings), "tried")
        edges = materialize(
            _verified(centre_pairs, candidate_texts, similarity).drop("jaccard"),
            "links",
        )
        initial_groups = find_component_roots(edges).toDF("doc_id", "group")
        cross_pairs = _find_cross_group_pairs(
            postings, initial_groups, candidate_texts, similarity
        )
        new_edges = _verified(
            cross_pairs.join(centre_pairs, centre_pairs.columns, "left_anti"),
            candidate_texts,
            similarity,
        )
        roots = find_component_roots(initial_groups.union(new_edges.drop("jaccard")))
        return lookup_join(members, roots.toDF("set_id", "root"), ["set_id"]).select(
            "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("component_id")
        )

    return materialize_with_cleanup(docs.sparkSession, "components", compute_components)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, and map each document to its set.

    Returns:
        The pairs (``doc_id`` < ``other_id``, ``jaccard``), with each set identified by its smallest
        ``doc_id``; and per document ``doc_id``, ``n_shingles`` and that identifier as ``set_id``.
    """
    members, candidate_texts, postings = _build_index(docs, similarity)
    empty_groups = candidate_texts.select(
        "doc_id", F.col("doc_id").alias("group")
    ).limit(0)
    candidate_pairs = _find_cross_group_pairs(
        postings, empty_groups, candidate_texts, similarity
    )
    return _verified(candidate_pairs, candidate_texts, similarity), members


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with all its columns."""
    docs = _deduplicate_by_id(docs)
    duplicates = (
        components(docs, similarity).filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, shuffling only the rows with duplicate ids."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1"), "repeated"
    )
    if duplicate_ids.isEmpty():
        return docs
    same_id = docs["doc_id"] == duplicate_ids["doc_id"]
    duplicate_ids = broadcast_if_small(duplicate_ids)
    max_text_row = F.max_by(F.struct("*"), null_to_empty("text")).alias("row")
    deduplicated = (
        docs.join(duplicate_ids, same_id, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return docs.join(duplicate_ids, same_id, "left_anti").union(
        deduplicated.select("row.*")
    )


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's ``set_id``, the texts of the candidate sets, and their postings."""

    def compute_set_metadata(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashes = similarity.hashed(text)
            size = len(hashes)
            bands = similarity.bands(size)
            allowances = [
                (band, similarity.most_differences(min(size, band))) for band in bands
            ]
            yield doc_id, size, compute_set_digest(hashes), allowances

    texts = _deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    schema = (
        "doc_id long, n_shingles long, digest binary,"
        " allowances array<struct<band int, differences long>>"
    )
    set_metadata = materialize(map_rows(texts, compute_set_metadata, schema), "sets")
    sets = (
        set_metadata.filter("n_shingles > 0")
        .groupBy("digest", "allowances")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    set_ids = sets.select("digest", F.col("doc_id").alias("set_id"))
    members = lookup_join(set_metadata, set_ids, ["digest"]).select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")
    )
    candidate_texts = materialize(
        jaccard_index.find_candidate_texts(texts, sets, similarity), "suspects"
    )
    return (
        members,
        candidate_texts,
        materialize(
            jaccard_index.build_postings(candidate_texts, similarity), "postings"
        ),
    )


def _find_centre_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with its likeliest matches: the most frequent centres of its buckets.

    A bucket's centre is its set with the highest ``centrality``.
    """
    centres = postings.groupBy("bucket").agg(
        F.max_by("doc_id", "centrality").alias("centre")
    )
    by_count_desc = Window.partitionBy("doc_id").orderBy(F.desc("count"), "centre")
    top_centres = (
        lookup_join(postings, centres, ["bucket"], "inner")
        .filter("doc_id != centre")
        .groupBy("doc_id", "centre")
        .count()
        .withColumn("place", F.row_number().over(by_count_desc))
        .filter(F.col("place") <= _MAX_INITIAL_CENTRES)
    )
    return _distinct_pairs(top_centres, "doc_id", "centre")


def _find_cross_group_pairs(
    postings: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find pairs from different groups that share a bucket and pass the size and sketch filters.

    A bucket's central group is never joined with itself, regardless of its size.
    """
    mixed_postings = _filter_multi_group_buckets(postings, groups).join(
        _compute_sketches(texts, similarity), "doc_id"
    )
    mixed_postings = materialize(mixed_postings, "contested")

    def hash_salt(count_column: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count_column))

    def explode_salts(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    target_central_flags = F.array_distinct(F.array(F.lit(False), ~F.col("is_central")))
    probes = (
        mixed_postings.filter("is_probe")
        .withColumn("is_central", F.explode(target_central_flags))
        .withColumn("tile_row", hash_salt("tile_rows"))
        .withColumn("tile_column", explode_salts("tile_columns"))
    )
    indexed = (
        mixed_postings.filter("NOT is_probe")
        .withColumn("tile_row", explode_salts("tile_rows"))
        .withColumn("tile_column", hash_salt("tile_columns"))
    )
    size = F.col("probe.size")
    other_size = F.col("filed.size")
    percent = similarity.percent
    hamming_distance = sum(
        F.expr(f"bit_count(probe.{word} ^ filed.{word})") for word in _SKETCH_COLUMNS
    )
    pairs = (
        probes.alias("probe")
        .join(
            indexed.alias("filed"), ["bucket", "is_central", "tile_row", "tile_column"]
        )
        .filter("probe.group != filed.group")
        .filter("(probe.size, probe.doc_id) < (filed.size, filed.doc_id)")
        .filter(100 * size >= percent * other_size)
        .filter(
            (100 + percent) * hamming_distance <= (100 - percent) * (size + other_size)
        )
    )
    return _distinct_pairs(pairs, "probe.doc_id", "filed.doc_id")


def _filter_multi_group_buckets(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the postings of probed buckets that contain more than one group."""
    labelled = lookup_join(postings, broadcast_if_small(groups), ["doc_id"]).withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    buckets = (
        labelled.groupBy("bucket")
        .agg(
            F.max_by("group", "centrality").alias("central_group"),
            F.ceil(F.count_if("is_probe") / _TILE_SIDE).alias("tile_rows"),
            F.ceil(F.count_if(~F.col("is_probe")) / _TILE_SIDE).alias("tile_columns"),
            (F.min("group") != F.max("group")).alias("is_mixed"),
        )
        .filter("is_mixed AND tile_rows > 0 AND tile_columns > 0")
    )
    # Materialize so that a retried task cannot break a tie for the central group differently.
    buckets = broadcast_if_small(materialize(buckets.drop("is_mixed"), "buckets"))
    return (
        lookup_join(labelled, buckets, ["bucket"], "inner")
        .withColumn("is_central", F.col("group") == F.col("central_group"))
        .drop("centrality", "central_group")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def generate_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashes = similarity.hashed(text)
            yield doc_id, len(hashes), *compute_parity_sketch(hashes)

    schema = ", ".join(f"{name} long" for name in ("doc_id", "size", *_SKETCH_COLUMNS))
    return map_rows(texts.select("doc_id", "text"), generate_sketches, schema)


def _distinct_pairs(rows: DataFrame, *id_columns: str) -> DataFrame:
    pairs = rows.select(
        F.least(*id_columns).alias("doc_id"), F.greatest(*id_columns).alias("other_id")
    )
    return pairs.filter("doc_id != other_id").distinct()


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, other_id, text, other_text in rows:
            shingles = similarity.shingles(text)
            other_shingles = similarity.shingles(other_text)
            intersection_size = len(shingles & other_shingles)
            union_size = len(shingles) + len(other_shingles) - intersection_size
            if 100 * intersection_size >= similarity.percent * union_size:
                yield doc_id, other_id, intersection_size / union_size

    texts = texts.select("doc_id", "text")
    with_text = lookup_join(pairs, texts, ["doc_id"])
    with_both_texts = lookup_join(
        with_text, texts.toDF("other_id", "other_text"), ["other_id"]
    )
    return map_rows(
        with_both_texts.select("doc_id", "other_id", "text", "other_text"),
        verify,
        "doc_id long, other_id long, jaccard double",
    )
