"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest

from daytally.llm import jaccard_join, queries
from daytally.llm.pigeonhole import SimilarityConfig
from tests.llm.support import (
    make_documents,
    read_corpus_rows,
    with_clashing_columns,
    words,
)
from tests.support.frames import count_rows

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingle_sets(texts, shingle_size):
    tokens_by_id = {
        i: re.findall("[^ \t-\r]+", (t or "").translate(ASCII_LOWER_TABLE))
        for i, t in texts.items()
    }
    return {
        i: {
            tuple(tokens[pos : pos + shingle_size])
            for pos in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for i, tokens in tokens_by_id.items()
    }


def brute_force_links(shingle_sets, threshold_percent):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(sorted(shingle_sets.items()), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= threshold_percent * (len(a) + len(b) - overlap)
    }


def brute_force_components(texts, similarity):
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    components = {i: {i} for i in shingle_sets}
    for i, j in brute_force_links(shingle_sets, similarity.percent):
        if components[i] is not components[j]:
            components |= dict.fromkeys(merged := components[i] | components[j], merged)
    return Counter((i, len(shingle_sets[i]), min(components[i])) for i in shingle_sets)


def near_duplicate_texts(rng, sizes):
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    texts = []
    for size in sizes:
        variants = [words(rng, size, 60)]
        for _ in range(24):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 25)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 2)] = words(
                    rng, rng.randint(0, 2), 60
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-500, 5_000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(1, 70)]
)
def test_finds_all_similar_pairs_across_bands_and_tiles(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 5)
    texts = near_duplicate_texts(
        random.Random(1), [2, 5, 11, 17, 25, 37, 55, 82, 125, 280]
    )
    sets = build_shingle_sets(texts, similarity.shingle_words)
    set_ids = {
        i: min(j for j in sets if sets[j] == sets[i]) if sets[i] else i for i in sets
    }
    pairs, members = jaccard_join.find_similar_pairs(
        make_documents(spark, texts.items()), similarity
    )
    expected = brute_force_links(
        {i: sets[i] for i in set_ids.values()}, similarity.percent
    )
    assert count_rows(pairs, "doc_id", "other_id") == Counter(expected)
    assert count_rows(members, "doc_id", "set_id") == Counter(set_ids.items())


def test_components_handle_transitive_chains_and_edge_case_rows(spark):
    rng = random.Random(2)
    chain_words = words(rng, 400)
    long_text = " ".join(words(rng, 30_000))
    edge_cases = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\x0bTWO",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 900,
    ]
    edge_cases += [
        long_text,
        f"{long_text} more",
        "a b c d e f g h i",
        "a b c d e f g h",
    ]
    edge_cases += [" ".join(chain_words[pos : pos + 80]) for pos in range(0, 300, 6)]
    edge_cases += [
        " ".join(chain_words),
        " ".join(
            [*chain_words[:99], chain_words[100], chain_words[99], *chain_words[101:]]
        ),
    ]
    texts = near_duplicate_texts(rng, [30, 60, 120, 250]) | dict(
        enumerate(edge_cases, 2**62)
    )
    docs = with_clashing_columns(
        make_documents(spark, [*texts.items(), (None, "no id")])
    )
    assert count_rows(jaccard_join.components(docs)) == brute_force_components(
        texts, SimilarityConfig()
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    base = words(random.Random(3), 150)
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    near_duplicates = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(900)
    ]
    actual = jaccard_join.components(
        make_documents(spark, near_duplicates + [" ".join(base)] * 900)
    )
    assert count_rows(actual, "component_id") == Counter({(0,): 1_800})
    assert sum(pair_counts) < 3 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "a b"),
        (5, "A B"),
        (5, "A B"),
        (6, "c"),
        (6, "d"),
        (None, "e"),
        (8, None),
        (9, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_rows(deduplicated, "doc_id", "text") == Counter(
        [(5, "A B"), (6, "d"), (8, None), (9, "")]
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_corpus_rows(sample_dir, "documents")
    }
    actual = count_rows(queries.near_duplicate_groups(spark, sample_dir))
    assert actual == brute_force_components(texts, SimilarityConfig(3, 90))
