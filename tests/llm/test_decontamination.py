"""Tests for decontamination, using brute-force greedy tiling and injected benchmark passages."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import decontamination, queries
from daytally.llm.decontamination import TilingConfig
from daytally.llm.tiling import SeedIndex, find_greedy_tiles, tokenize_and_hash
from tests.llm.support import (
    make_documents,
    collect_dicts,
    read_corpus_rows,
    with_clashing_columns,
    words,
)
from tests.support.frames import make_df, count_rows

LETTERS = st.lists(st.sampled_from("abc"), max_size=30)


def reference_tiles(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_length - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(doc) - length + 1):
                if item[i : i + length] == doc[j : j + length]:
                    item[i : i + length], doc[j : j + length] = [1] * length, [
                        2
                    ] * length
                    tiles.append((i, j, length))
    return tiles


def make_benchmark(spark, texts):
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(LETTERS, LETTERS, st.integers(1, 4))
def test_tiles_match_reference_and_are_bounded_by_seed_coverage(item, doc, min_length):
    item_words = tokenize_and_hash(" ".join(item))
    doc_words = tokenize_and_hash(" ".join(doc))
    tiles = find_greedy_tiles(item_words, doc_words, min_length)
    assert tiles == reference_tiles(item, doc, min_length)
    _, seed_coverage = SeedIndex([item_words], min_length).seeded_words(doc_words)
    assert sum(tile.length for tile in tiles) <= seed_coverage.sum()


def test_flags_obfuscated_items_but_not_small_overlaps(spark):
    rng = random.Random(1)
    item = words(rng, 30)
    other_item = words(rng, 20)
    filler = words(rng, 100_000)
    texts = [
        filler + item,
        [*item[20:], "and", *item[10:20], "so", *item[:10]],
        [f"{word.upper()},\n" for word in item[:15]],
        [*other_item, *item],
        item[:14],
        item[:10] * 3,
        sorted(item),
    ]
    docs = make_documents(spark, map(" ".join, texts))
    benchmark = make_benchmark(
        spark, [" ".join(item), None, "", item[0], " ".join(other_item)]
    )
    flagged = decontamination.flag_contaminated(
        docs, benchmark, TilingConfig(block_chars=100)
    )
    assert count_rows(flagged.drop("tiles")) == Counter(
        [
            (0, True, 1, 0, 1),
            (1, True, 1, 0, 1),
            (2, True, 1, 0, 0.5),
            (3, True, 2, 0, 1),
        ]
        + [(doc_id, False, 0, None, None) for doc_id in (4, 5, 6)]
    )
    assert flagged.filter("doc_id = 1").first().tiles == [
        (0, 22, 10),
        (10, 11, 10),
        (20, 0, 10),
    ]


def test_handles_edge_case_rows(spark):
    item = "la " * 12
    rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (None, item),
        (4, item * 3_000),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    benchmark = make_benchmark(spark, [item] * 2)
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert count_rows(clean_docs, "doc_id", "text") == Counter(rows[:4])
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(
        rows
    )
    assert decontamination.flag_contaminated(docs.limit(0), benchmark).isEmpty()


def test_sample_leaks_match_substring_search(spark, sample_dir):
    items = [
        " ".join(row["text"].split())
        for row in read_corpus_rows(sample_dir, "benchmark")
    ]
    texts = {
        r["doc_id"]: " ".join(r["text"].split())
        for r in read_corpus_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = collect_dicts(queries.benchmark_leaks(spark, sample_dir))
    assert any(expected.values())
    assert {row["doc_id"]: row["contaminated"] for row in actual} == expected
