"""Greedy string tiling between a benchmark item and a document, using hashed words.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from daytally.llm.hashing import karp_rabin_hashes, hash_words

_WORD_PATTERN = re.compile(r"\w+")


class Tile(NamedTuple):
    """A word span shared by an item and a document. Positions are zero-based word offsets."""

    item_start: int
    doc_start: int
    length: int


def tokenize_and_hash(text: str) -> np.ndarray:
    """Split a text into words and hash them, ignoring case, whitespace and punctuation."""
    return hash_words(map(str.encode, _WORD_PATTERN.findall(text.casefold())))


class SeedIndex:
    """An index of the positions of every seed (an n-gram of ``seed_words`` words) in the items."""

    def __init__(self, items: Sequence[np.ndarray], seed_words: int):
        self._seed_words = seed_words
        lengths = [len(item) for item in items]
        self._item_at = np.repeat(np.arange(len(items)), lengths)
        seeds = karp_rabin_hashes(np.concatenate(items), seed_words)
        starts = np.flatnonzero(
            self._item_at[: len(seeds)] == self._item_at[seed_words - 1 :]
        )
        self._starts = starts[np.argsort(seeds[starts])]
        self._seeds = seeds[self._starts]
        # A bitmap on the hash prefix rejects most of a document's n-grams before the binary search.
        prefix_bits = len(starts).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._may_occur = np.zeros(1 << prefix_bits, bool)
        self._may_occur[self._seeds >> self._shift] = True

    def seeded_words(self, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the items that share a seed with ``doc``, and how many words those seeds cover.

        Every tile consists of seeds, so each count is an upper bound on the item's tiling coverage.
        """
        hashes = karp_rabin_hashes(doc, self._seed_words)
        hashes = hashes[self._may_occur[hashes >> self._shift]]
        lefts = self._seeds.searchsorted(hashes)
        rights = self._seeds.searchsorted(hashes, "right")
        match_ranges = set(zip(lefts[lefts < rights], rights[lefts < rights]))
        if not match_ranges:
            return lefts[:0], lefts[:0]
        starts = np.concatenate(
            [self._starts[left:right] for left, right in match_ranges]
        )
        covered_positions = np.unique(starts[:, None] + np.arange(self._seed_words))
        return np.unique(self._item_at[covered_positions], return_counts=True)


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly mark the longest unmarked common span of at least ``min_length`` words.

    Ties are broken by the earliest position in the item, then the earliest in the document.
    """
    item_text = _MarkedText(item)
    doc_text = _MarkedText(doc)
    tiles = []
    length = min(len(item), len(doc))
    while length := _find_longest_match_length(item_text, doc_text, min_length, length):
        tiles.extend(_mark_tiles(item_text, doc_text, length))
        length -= 1
    return tiles


class _MarkedText:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.is_marked = np.zeros(len(words), bool)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all unmarked spans of ``length`` words."""
        cumulative_marks = np.concatenate([[0], self.is_marked.cumsum()])
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, karp_rabin_hashes(self.words, length)[starts]


def _find_longest_match_length(
    item: _MarkedText, doc: _MarkedText, low: int, high: int
) -> int:
    """Binary search ``[low, high]`` for the length of the longest unmarked match, or return 0."""
    longest = 0
    while low <= high:
        length = (low + high) // 2
        if np.isin(item.free_runs(length)[1], doc.free_runs(length)[1]).any():
            longest, low = length, length + 1
        else:
            high = length - 1
    return longest


def _mark_tiles(item: _MarkedText, doc: _MarkedText, length: int) -> Iterator[Tile]:
    item_starts, item_hashes = item.free_runs(length)
    doc_starts, doc_hashes = doc.free_runs(length)
    is_shared = np.isin(item_hashes, doc_hashes)
    for item_start, span_hash in zip(
        item_starts[is_shared].tolist(), item_hashes[is_shared]
    ):
        item_span = slice(item_start, item_start + length)
        if item.is_marked[item_span].any():
            continue
        for doc_start in doc_starts[doc_hashes == span_hash].tolist():
            doc_span = slice(doc_start, doc_start + length)
            if (
                not doc.is_marked[doc_span].any()
                and (item.words[item_span] == doc.words[doc_span]).all()
            ):
                item.is_marked[item_span] = doc.is_marked[doc_span] = True
                yield Tile(item_start, doc_start, length)
                break
