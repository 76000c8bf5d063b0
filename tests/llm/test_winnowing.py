"""Test winnowing against a pure Python implementation and check its detection guarantee."""

import random
from collections import Counter

from pyspark.sql import functions as F

from daytally.llm import winnowing
from tests.llm.support import (
    make_documents,
    collect_dicts,
    with_clashing_columns,
    words,
)
from tests.support.frames import make_df, count_rows


def test_rolling_hashes_match_reference_and_winnow_picks_rightmost_minimum(spark):
    rng = random.Random(1)
    arrays = [
        [rng.choice([1, 2, 2**47 - 1]) for _ in range(n % 25)] for n in range(200)
    ]
    df = make_df(spark, "v array<long>", [(values,) for values in arrays]).select(
        "v",
        winnowing.rolling_hashes(F.col("v"), 3).alias("hashes"),
        winnowing.winnow(F.col("v"), 4).alias("marks"),
    )
    for values, hashes, fingerprint in df.collect():
        expected_hashes, current_hash = [], 0
        for i, value in enumerate(values):
            outgoing_term = values[i - 3] * winnowing._BASE**3 if i >= 3 else 0
            current_hash = (
                current_hash * winnowing._BASE + value - outgoing_term
            ) % winnowing._HASH_MODULUS
            expected_hashes.append(current_hash)
        assert hashes == (expected_hashes[2:] or expected_hashes[-1:])

        indexed = list(enumerate(values))
        windows = [
            indexed[i : i + 4] for i in range(max(len(values) - 3, bool(values)))
        ]
        assert fingerprint == sorted(
            {min(w, key=lambda entry: (entry[1], -entry[0])) for w in windows}
        )


def test_shared_eight_word_passage_always_yields_common_fingerprint_hash(spark):
    rng = random.Random(2)
    passage = words(rng, 8)
    texts = [
        " ".join(words(rng, offset) + passage + words(rng, offset % 7))
        for offset in range(100)
    ]
    df = make_documents(spark, texts).select("doc_id", winnowing.fingerprint("text"))
    aligned = [
        {(entry.position - offset, entry.hash) for entry in entries}
        for offset, entries in df.collect()
    ]
    assert set.intersection(*aligned)


def test_fingerprint_handles_edge_cases(spark):
    long_text = " ".join(words(random.Random(3), 100_000))
    texts = [None, "", " \n", "One  two", "one two", "one two", "two one", long_text]
    docs = with_clashing_columns(make_documents(spark, texts))
    fingerprint = winnowing.fingerprint("text")
    rows = collect_dicts(
        docs.select(
            F.size(fingerprint).alias("n"),
            winnowing.format_fingerprint(fingerprint).alias("text"),
        )
    )
    assert [row["n"] for row in rows[:-1]] == [0, 0, 0, 1, 1, 1, 1]
    assert 39_000 < rows[-1]["n"] < 41_000
    assert len({row["text"] for row in rows}) == 4

    similarities = [
        winnowing.fingerprint_similarity(fingerprint, winnowing.fingerprint(F.lit(t)))
        for t in ("", "ONE TWO")
    ]
    assert count_rows(docs.select(similarities)) == Counter(
        {(1, 0): 3, (0, 1): 3, (0, 0): 2}
    )
    assert docs.limit(0).select(fingerprint).isEmpty()
