"""Tests that sequence packing preserves all token IDs and matches chunk-by-chunk placement."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytally.llm import packing, queries, tables
from daytally.llm.tokenization import Encoder
from tests.llm.support import (
    make_documents,
    collect_dicts,
    read_corpus_rows,
    with_clashing_columns,
    words,
)
from tests.support.frames import make_df, count_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tables.get_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(chunks):
    """Return each sequence's token count, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_encoder_matches_reference_tokenizer(ids_of):
    encoder = Encoder(Path(tables.get_tokenizer_file()).read_text("utf-8"))
    rng = random.Random(1)
    fragments = [*"aZ9 \n\t\r\x0b\x1c\x85\xa0\0.'é!", "'s", "'ll", "  ", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    texts += [
        f"a{c}b {c}{c}1{c} {c} 's" for c in map(chr, [*range(0x3200), 0x4E00, 0x1F355])
    ]
    texts += [
        "a <|endoftext|> b",
        "".join(rng.choices(fragments, k=250_000)),
        " " * 490_000 + "a",
    ]
    assert [encoder.ids(text).tolist() for text in texts] == list(map(ids_of, texts))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_patterns_match_worst_fit_decreasing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        if packs and packs[0] + length <= 16:
            packs[0] += length
        else:
            packs.append(length)
    patterns = packing.plan_patterns(Counter(lengths), 16)
    assert sorted(p.tokens for p in patterns for _ in range(p.copies)) == sorted(packs)
    packed_lengths = [
        n for p in patterns for n, count in p.contents for _ in range(count * p.copies)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(2)
    histogram = {
        length: rng.randrange(10**12 // (length + 50)) for length in range(1, 1025)
    }
    assert len(packing.plan_patterns(histogram, 1024)) <= 3 * 1024


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    long_text = " ".join(words(random.Random(3), 5_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    rows += [(doc_id, "a third of all rows") for doc_id in range(10, 400)]
    chunks = packing.tokenize_and_chunk(
        make_documents(spark, rows), tables.get_tokenizer_file(), 32
    )
    packed = packing.pack_chunks(with_clashing_columns(chunks), 32)
    packed_rows = collect_dicts(packed)
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.build_sequences(packed, 32, pad_id=7))
    }

    actual = Counter()
    for chunk in packed_rows:
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")[
            chunk["offset"] :
        ]
        actual.update(
            (chunk["doc_id"], chunk["start"] + i, ids[i])
            for i in range(chunk["length"])
        )
    assert actual == Counter(
        (i, *indexed_token)
        for i, text in rows
        for indexed_token in enumerate([*ids_of(text), 0])
    )
    assert max(get_sequence_lengths(packed_rows)) == 32 and all(
        chunk["rank"] == "rank" for chunk in packed_rows
    )
    for sequence in sequences.values():
        n_tokens = sum(sequence["lengths"])
        padding = [] if n_tokens.bit_count() == 1 else [7] * (32 - n_tokens)
        assert np.frombuffer(sequence["ids"], "<u4")[n_tokens:].tolist() == padding
    columns = "doc_id", "start", "sequence_id", "offset"
    assert count_rows(
        packing.pack_chunks(chunks.repartition(3), 32), *columns
    ) == count_rows(packed, *columns)


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    chunks = make_df(spark, "doc_id long, start long, length long", [(1, 0, 2_000)])
    assert packing.pack_chunks(
        packing.tokenize_and_chunk(
            make_documents(spark, []), tables.get_tokenizer_file()
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 1024"):
        packing.pack_chunks(chunks)


def test_packs_sample_losslessly_with_little_padding(spark, sample_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_corpus_rows(sample_dir, "documents")
    }
    chunks = collect_dicts(queries.packed_pieces(spark, sample_dir))
    tokens_seen = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            tokens_seen[chunk["doc_id"]],
            len(token_ids),
        )
        tokens_seen[chunk["doc_id"]] += chunk["length"]
        expected_ids = np.array(token_ids[chunk["start"] :][: chunk["length"]], "<u4")
        assert chunk["ids_crc32"] == zlib.crc32(expected_ids.tobytes())
    assert tokens_seen == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(get_sequence_lengths(chunks)) == 1024
        and np.mean(get_sequence_lengths(chunks)) > 0.99 * 1024
    )
