"""Shingle sets and pigeonhole signatures, at least one of which similar sets must share.

Shingles are hash-partitioned into segments. Two sets that differ in at most ``d`` shingles cannot
differ in ``d + 1`` segments, and a segment in which they are not within one deletion of each other
accounts for at least two differences. See Deng, Li, Wen and Feng, "An Efficient Partition Based
Method for Exact Set Similarity Joins" (2015).
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import xxhash

from daytally.llm.hashing import karp_rabin_hashes, mix_hashes, hash_words

SKETCH_WORDS = 16

# Each size band is identified by its maximum set size, which grows by a factor of 1.5 per band.
_SIZE_BANDS = [16 * 3**step // 2**step for step in range(46)]
_SEGMENT_SALT = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if their shingle Jaccard similarity is at least ``percent``.

    Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle, and a text without words has no shingles.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in ``text``."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed(self, text: bytes) -> np.ndarray:
        """Return the shingle set as sorted, distinct 64-bit hashes."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            mix_hashes(
                karp_rabin_hashes(
                    word_hashes, min(self.shingle_words, len(word_hashes))
                )
            )
        )
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        return hashes[is_first]

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference from a matching set that is at least as large."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> list[int]:
        """Return the size bands covering a set and its smaller matches, with its own band last."""
        min_match_size = -(-size * self.percent // 100)
        return _SIZE_BANDS[
            bisect_left(_SIZE_BANDS, min_match_size) : bisect_left(_SIZE_BANDS, size)
            + 1
        ]

    def segment_count(self, band: int) -> int:
        """Return the pigeonhole minimum number of segments, plus slack to tolerate common ones."""
        return self.most_differences(band) * 17 // 16 + 3

    def partition(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and the signature of each segment's subset.

        A signature is a salted sum of hashes, so subtracting a shingle's hash gives the signature
        of the subset without that shingle.
        """
        n_segments = self.segment_count(band)
        segments = (
            (hashes >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)
        ).astype(np.int64)
        signatures = (
            np.arange(band << 32, (band << 32) + n_segments, dtype=np.uint64)
            * _SEGMENT_SALT
        )
        np.add.at(signatures, segments, hashes)
        return segments, signatures


def compute_set_digest(hashes: np.ndarray) -> bytes:
    """Return a 128-bit digest that is identical for equal sets."""
    return xxhash.xxh3_128_digest(hashes.tobytes())


def compute_parity_sketch(hashes: np.ndarray) -> list[int]:
    """Return a bitmap in which each shingle toggles one bit.

    The Hamming distance between two sketches never exceeds their sets' symmetric difference.
    """
    n_bits = 64 * SKETCH_WORDS
    flip_counts = np.bincount(
        (hashes % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64).tolist()
