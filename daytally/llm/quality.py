"""A text quality classifier that compares compressed sizes under two dictionaries.

One Zstandard dictionary is trained on good texts and one on bad texts. The bytes that the good one
saves over the bad one, per byte of text, are calibrated to a probability with Platt scaling.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import use_small_batches
from daytally.llm.expressions import null_to_empty, unique_column_name
from daytally.scratch import cached

_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 112_640
# Texts are compressed in blocks. Otherwise a long text would act as its own dictionary, and its
# score would drift towards neutral.
_BLOCK_BYTES = 512
# Smoothing prior: each text is scored as if it also contained this many bytes of typical text. Small
# savings on a tiny text are then weak evidence, while a long text neither dictionary helps stands out.
_PRIOR_BYTES = 128
_N_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries of at most 110 KB each, and their calibration parameters."""

    bad_dictionary: bytes
    good_dictionary: bytes
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def measure(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return a ``(2, n)`` array of the bytes saved by the good dictionary and the text lengths."""
        compressors = [
            _build_compressor(data)
            for data in (self.bad_dictionary, self.good_dictionary, b"")
        ]

        def compute_bytes_saved(block: bytes) -> int:
            bad_size, good_size, baseline_size = (
                len(compressor.compress(block)) for compressor in compressors
            )
            # Cap at the no-dictionary size: on repetitive text a dictionary can cause longer
            # matches to be missed, which says nothing about quality.
            return min(bad_size, baseline_size) - min(good_size, baseline_size)

        measurements = [
            (sum(map(compute_bytes_saved, _split_into_blocks(text))), len(text))
            for text in texts
        ]
        return np.array(measurements, float).reshape(-1, 2).T

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each text is good, or 0 for an empty text."""
        bytes_saved, lengths = self.measure(texts)
        savings = _smoothed_savings_per_byte(bytes_saved, lengths, self.typical_saving)
        return _sigmoid(self.slope * savings + self.intercept) * (lengths > 0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8_000,
    sample_bytes: int = 48 << 20,
) -> QualityModel:
    """Train a model on a bounded sample of the labelled documents, selected by ``doc_id`` hash.

    Calibration is fitted on out-of-fold measurements from cross-validation. If either class is
    missing, the model predicts the smoothed fraction of good labels, or 0.5 if there are no labels.

    Args:
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Rows with other values or no
            id are ignored, and conflicting labels resolve to the lower value.
        sample_rows: Maximum number of labelled documents to sample.
        sample_bytes: Maximum total text size. Texts are never truncated; empty ones are skipped.
    """
    texts, is_good = _sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    n_good = int(is_good.sum())
    n_bad = int((~is_good).sum())
    if not n_good or not n_bad:
        return QualityModel(
            b"", b"", intercept=float(np.log((n_good + 1) / (n_bad + 1)))
        )
    folds = np.where(is_good, is_good.cumsum(), (~is_good).cumsum()) % _N_FOLDS
    measurements = np.zeros((2, len(texts)))
    for fold in range(_N_FOLDS):
        held_out = folds == fold
        measurements[:, held_out] = _train_uncalibrated_model(
            texts[~held_out], is_good[~held_out]
        ).measure(texts[held_out])
    bytes_saved, lengths = measurements
    typical_saving = float(np.median(bytes_saved / lengths))
    slope, intercept = _fit_platt_scaling(
        _smoothed_savings_per_byte(bytes_saved, lengths, typical_saving), is_good
    )
    uncalibrated_model = _train_uncalibrated_model(texts, is_good)
    return replace(
        uncalibrated_model,
        typical_saving=typical_saving,
        slope=slope,
        intercept=intercept,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add the probability that each row's text is good, without a shuffle.

    Only ``text`` is read, so identical texts get the same score. Null and empty texts score 0, and
    long texts are scored on all their blocks. ``column`` is overwritten if it exists, and other
    columns pass through. Duplicate rows are kept, and empty input gives an empty result.
    """

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.probabilities(text.as_py() for text in texts))

    use_small_batches(docs.sparkSession)
    return docs.withColumn(column, probability(null_to_empty("text").cast("binary")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    column = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, column)
        .filter(F.col(column) >= threshold)
        .drop(column)
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(sample_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
    )
    with cached(examples):
        remaining_bytes, excluded_ids = sample_bytes, []
        sizes = examples.select(*sort_keys, F.octet_length("text")).collect()
        for _, doc_id, size in sorted(sizes):
            if size > remaining_bytes:
                excluded_ids.append(doc_id)
            else:
                remaining_bytes -= size
        within_budget = examples.filter(~F.col("doc_id").isin(excluded_ids))
        rows = sorted(within_budget.select(*sort_keys, "quality", "text").collect())
    texts = np.array([row.text.encode() for row in rows], object)
    return texts, np.array([row.quality == 1 for row in rows], bool)


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray, lengths: np.ndarray, typical_saving: float
) -> np.ndarray:
    return (bytes_saved + typical_saving * _PRIOR_BYTES) / (lengths + _PRIOR_BYTES)


def _train_uncalibrated_model(texts: np.ndarray, is_good: np.ndarray) -> QualityModel:
    return QualityModel(
        _train_dictionary(texts[~is_good]), _train_dictionary(texts[is_good])
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    size = min(_DICTIONARY_BYTES, sum(map(len, blocks)) // 2)
    try:
        return zstandard.train_dictionary(
            size, blocks, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on; fall back to a raw-content dictionary.
        return b"".join(blocks)[:_DICTIONARY_BYTES]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _split_into_blocks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    )


def _fit_platt_scaling(savings: np.ndarray, is_good: np.ndarray) -> list[float]:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps them finite."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    features = np.column_stack([savings, np.ones(len(savings))])
    weights = np.zeros(2)
    for _ in range(100):
        predictions = _sigmoid(features @ weights)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + 1e-9 * np.eye(2)
        # Halve the Newton step to avoid overshooting into the sigmoid's saturated regions.
        weights += np.linalg.solve(hessian, features.T @ (targets - predictions)) / 2
    return weights.tolist()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
