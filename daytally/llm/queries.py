"""Queries that run the operators with production settings, each taking ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    sharding,
    tables,
)
from daytally.llm.expressions import null_to_empty
from daytally.llm.pigeonhole import SimilarityConfig
from daytally.scratch import materialize, new_scratch_path

# DuckDB SQL equivalent of texts_without_boilerplate.
TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT
        doc_id, source, count(*) OVER (PARTITION BY source) AS site_pages,
        unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM documents
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS n_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM lines)
), judged AS (
    SELECT *, trimmed <> '' AND n_pages >= 5 AND 50 * n_pages > site_pages AS goes FROM counted
), rebuilt AS (
    SELECT
        doc_id, count(*) FILTER (goes) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '') AS kept
    FROM judged GROUP BY doc_id
)
SELECT
    doc_id, kept AS text, lang, source, length(kept) AS n_chars,
    coalesce(n_dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each HTML page."""
    weights = html_extraction.fit(tables.read(spark, data_dir, "pages"))
    extracted = html_extraction.with_main_text(
        tables.read_repartitioned(spark, data_dir, "pages"), weights
    )
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    docs = tables.read_repartitioned(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(docs, tables.get_tokenizer_file())
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity on three-word shingles."""
    docs = tables.read_repartitioned(spark, data_dir, "documents")
    return jaccard_join.components(docs, SimilarityConfig(shingle_words=3, percent=90))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matching words."""
    docs = tables.read_repartitioned(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        docs, tables.read(spark, data_dir, "benchmark")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that appear in over 2% of the documents from the same source."""
    cleaned = line_dedup.drop_boilerplate(tables.read(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards, with each one's position, size and checksum."""
    records = tables.read(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
    )
    records = materialize(records, "records")
    loads = sharding.measure(records, F.col("size"))
    slot_map = sharding.SlotMapStore(
        spark, new_scratch_path(spark, "slot-map")
    ).rebalance(loads, 40)
    return sharding.assign_shard_positions(records, slot_map, loads).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        sharding.virtual_slot(len(slot_map.owners)).alias("virtual_slot"),
        F.lit(slot_map.version).alias("map_version"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out from training."""
    docs = tables.read_repartitioned(spark, data_dir, "documents")
    return quality.score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a classifier on the labels in ``data_dir``, holding out a third for evaluation."""
    labels = tables.read(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit(tables.read(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
