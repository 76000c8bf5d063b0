"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that
also holds ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Every stage processes the full text, accepts extra columns with any name, and returns an empty
DataFrame for empty input. Unless a stage says otherwise, rows with nulls or empty text are kept,
and duplicate rows are treated identically.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    tables,
)
from daytally.llm.expressions import unique_column_name
from daytally.llm.queries import quality_model
from daytally.scratch import materialize_with_cleanup


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality classifier. Null and empty texts are dropped."""
    return quality.filter_by_quality(docs, quality_model(spark, sf_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute ``n_chars``.

    A document is dropped only if it contained boilerplate and nothing else.
    """
    dropped_count_col = unique_column_name(docs, "n_lines_dropped")
    return (
        line_dedup.drop_boilerplate(docs, count_column=dropped_count_col)
        .filter((F.col(dropped_count_col) == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(dropped_count_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked at 80% Jaccard similarity of five-word shingles.

    Rows with a null id are dropped, and duplicate ids are reduced to one row. Texts with no words
    are never clustered.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields a single chunk containing only the end-of-text token id.
    """
    return packing.pack_chunks(
        packing.tokenize_and_chunk(docs, tables.get_tokenizer_file())
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
