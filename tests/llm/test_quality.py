"""Tests for the compression-based quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import quality, queries, tables
from tests.llm.support import (
    make_documents,
    collect_dicts,
    read_corpus_rows,
    with_clashing_columns,
)
from tests.support.frames import make_df, count_rows


def make_labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_corpus_rows(large_dir, "labels")
    }
    scored = collect_dicts(queries.quality_scores(spark, large_dir))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in scored
    )
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored
    )
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    scores, true_labels = np.array(
        [(row["score"], labels[row["doc_id"]]) for row in held_out]
    ).T
    assert (scores[true_labels == 1] >= 0.5).mean() > 0.98
    assert (scores[true_labels == 0] < 0.5).mean() > 0.95
    assert np.square(scores - true_labels).mean() < 0.02


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = tables.read(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = tables.read(spark, sample_dir, "documents").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, sample_dir
    )


def test_training_sample_respects_row_and_size_limits(spark):
    docs = make_documents(spark, ["x" * 10] * 49 + ["y" * 1_000])
    labels = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(500)])
    assert len(quality._sample_labelled_texts(docs, labels, 20, 10_000)[0]) == 20
    assert (
        quality._sample_labelled_texts(docs, labels, 100, 305)[0].tolist()
        == [b"x" * 10] * 30
    )


def test_handles_edge_case_rows(spark):
    good_text, spam_text = (
        "The quiet river bends past the mill. ",
        "BUY!! NOW!! $$$ CHEAP### ",
    )
    rows = [(n, (good_text if n % 2 else spam_text) * (2 + n)) for n in range(12)]
    rows += [
        (None, good_text * 50_000),
        (20, None),
        (21, ""),
        (22, spam_text * 3),
        (22, spam_text * 3),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    labels = [(n, n % 2) for n in range(12)] + [
        (None, 1),
        (20, 0),
        (21, None),
        (22, 1),
        (22, 0),
    ]
    model = quality.fit(docs, with_clashing_columns(make_labels(spark, labels)))
    scores = dict(
        count_rows(quality.score_quality(docs, model), "doc_id", "score").keys()
    )
    assert scores[20] == scores[21] == 0 and scores[22] < 0.5 < scores[None]
    filtered_docs = quality.filter_by_quality(docs, model)
    assert count_rows(filtered_docs) == count_rows(docs.filter("text LIKE 'The%'"))
    assert quality.score_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs = make_documents(spark, ["one", "two"])
    scored = collect_dicts(
        quality.score_quality(docs, quality.fit(docs, make_labels(spark, labels)))
    )
    assert [row["score"] for row in scored] == pytest.approx([expected] * 2)
