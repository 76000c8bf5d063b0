"""Exact edit-distance join that uses blocking to avoid an all-pairs comparison.

Two edits change at most six of a string's trigrams, so two strings within two edits share one of
their seven rarest trigrams (prefix filtering). The low-frequency trigrams among those seven are the
string's blocking signatures. If any of the seven is common, as with chain store names that differ
only in a number, every variant with up to two characters deleted is also used as a signature. Only
strings that share a signature are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.arrays import let
from daytally.functions.text import plain_form
from daytally.operators.joins import lookup_join
from daytally.scratch import materialize

MAX_EDITS = 2

_NGRAM_SIZE = 3
_N_RAREST_NGRAMS = MAX_EDITS * _NGRAM_SIZE + 1


def with_closest_name(
    df: DataFrame, known_df: DataFrame, name: str, entry: Column
) -> DataFrame:
    """Add the edit ``distance`` and the ``entry`` of the known row with the closest ``name``.

    The entry is returned in the ``closest`` column. Names are normalized before comparison, and
    ties go to the smallest entry. Both columns are null if no known name is within two edits.
    """
    normalized_name = plain_form(F.col(name))
    texts = df.withColumn("text", normalized_name)
    entries = known_df.groupBy(normalized_name.alias("known_text")).agg(
        F.min(entry).alias("closest")
    )
    best_matches = (
        lookup_join(
            edit_distance_join(texts, entries), entries, ["known_text"], "inner"
        )
        .groupBy("text")
        .agg(F.min(F.struct("distance", "closest")).alias("nearest"))
    )
    return lookup_join(texts, best_matches, ["text"]).select(*df.columns, "nearest.*")


def edit_distance_join(texts: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return all ``text`` and ``known_text`` pairs within two edits, with their ``distance``."""
    distance = F.levenshtein("text", "known_text", MAX_EDITS).cast("long")
    candidates = find_candidate_pairs(texts, known_df).withColumn("distance", distance)
    return candidates.filter("distance >= 0").distinct()


def find_candidate_pairs(texts: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return candidate ``text`` and ``known_text`` pairs, with one row per shared signature."""
    all_texts = texts.select("text", F.lit(False).alias("is_known")).union(
        known_df.select("known_text", F.lit(True))
    )
    indexed = materialize(_with_rare_ngrams(all_texts.distinct()), "names")
    rare_ngrams = F.col("rare_grams")
    signatures = F.when(F.size(rare_ngrams) == _N_RAREST_NGRAMS, rare_ngrams).otherwise(
        F.array_union(rare_ngrams, _deletion_signatures(F.col("text")))
    )
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    exploded = indexed.repartition(n_cores).withColumn(
        "signature", F.explode(signatures)
    )
    query_side = exploded.filter("NOT is_known").select("signature", "text")
    known_side = exploded.filter("is_known").select(
        "signature", F.col("text").alias("known_text")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    return query_side.join(known_side.hint("merge"), "signature").drop("signature")


def _with_rare_ngrams(texts: DataFrame) -> DataFrame:
    """Add ``rare_grams``, the rare n-grams among each string's seven least frequent.

    An n-gram is rare if comparing all strings that contain it is cheaper than generating their
    deletion signatures.
    """
    length = F.length("text").cast("long")
    padding = F.lit(" " * (_NGRAM_SIZE - 1))

    def hash_ngrams(padded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(padded) - _NGRAM_SIZE + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(padded, start, _NGRAM_SIZE))
        )

    distinct_ngrams = F.array_distinct(
        let(F.concat(padding, "text", padding), hash_ngrams)
    )
    ngrams = texts.withColumn("gram", F.explode(distinct_ngrams))
    ngram_counts = ngrams.groupBy("gram").agg(
        F.count("*").alias("n_texts"),
        (F.count("*") <= 8 + F.min(length * length) / 256).alias("is_rare"),
    )
    frequency_window = Window.partitionBy(*texts.columns).orderBy("n_texts", "gram")
    return (
        lookup_join(ngrams, ngram_counts, ["gram"], "inner")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _N_RAREST_NGRAMS)
        .groupBy(*texts.columns)
        .agg(
            F.collect_list(F.when(F.col("is_rare"), F.col("gram"))).alias("rare_grams")
        )
    )


def _deletion_signatures(text: Column) -> Column:
    def delete_char(value: Column, position: Column) -> Column:
        return F.overlay(value, F.lit(""), position, 1)

    # Deleting past the end is a no-op, so this also yields the variants with zero or one deletion.
    end = F.length(text) + 1
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), end),
            lambda i: F.transform(
                F.sequence(i, end),
                lambda j: F.xxhash64(delete_char(delete_char(text, i), j)),
            ),
        )
    )
