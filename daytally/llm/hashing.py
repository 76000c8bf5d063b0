"""64-bit hashes of words and word n-grams. All arithmetic intentionally wraps on overflow."""

from collections.abc import Iterable

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return one hash per word, deterministic across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def karp_rabin_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every word n-gram, in constant time per n-gram."""
    num_ngrams = len(word_hashes) - ngram_size + 1
    if num_ngrams <= 0 or ngram_size <= 0:
        return word_hashes[:0]
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    (word_hashes * _powers(_BASE, len(word_hashes))).cumsum(out=prefix_sums[1:])
    return (prefix_sums[ngram_size:] - prefix_sums[:num_ngrams]) * _powers(
        _INVERSE_BASE, num_ngrams
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that sums of n-gram hashes are sensitive to word order."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
