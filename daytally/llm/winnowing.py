"""Document fingerprinting by winnowing, using built-in Spark functions.

Every k-gram of words is hashed, and the minimum of each ``window`` consecutive hashes is selected,
taking the rightmost on ties. Two texts that share ``k + window - 1`` consecutive words are
guaranteed to share a selected hash within that passage. See Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting" (2003).

These are column expressions that depend only on their arguments and need no shuffle. Other columns,
duplicate rows and empty tables do not affect them, and the cost is linear in the text length.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.arrays import let
from daytally.llm.expressions import null_to_empty

# The rolling hash is a polynomial in ``_BASE`` modulo this prime; no step overflows 63 bits.
_HASH_MODULUS = 2**48 - 59
_BASE = 16_381


def fingerprint(text: Column | str, k: int = 5, window: int = 4) -> Column:
    """Return a text's fingerprint as an ordered array of ``position`` and ``hash`` structs.

    The text is lowercased and split on ASCII whitespace, and ``position`` is the k-gram's
    zero-based word offset. Fewer than ``k`` words form a single k-gram, and fewer than ``window``
    k-grams form a single window. A null or blank text has an empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(null_to_empty(text)), r"\s"), "")
    word_hashes = F.transform(
        words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 17)
    )
    return winnow(rolling_hashes(word_hashes, k), window)


def rolling_hashes(values: Column, k: int) -> Column:
    """Return the Karp-Rabin hash of every ``k`` consecutive values, or of all if there are fewer.

    Array functions cannot carry state from one position to the next, so each position hashes its
    own ``k`` values. The result is the same as updating the hash incrementally.
    """

    def update_hash(acc: Column, value: Column) -> Column:
        return (acc * _BASE + value) % _HASH_MODULUS

    def hash_kgrams(arr: Column) -> Column:
        def hash_kgram_at(start: Column) -> Column:
            return reduce(update_hash, _window_elements(arr, start, k))

        is_short = F.size(arr).between(1, k - 1)
        full_hash = F.array(F.aggregate(arr, F.lit(0).cast("long"), update_hash))
        return F.when(is_short, full_hash).otherwise(
            F.transform(_starts(arr, k), hash_kgram_at)
        )

    return let(values.cast("array<long>"), hash_kgrams)


def winnow(hashes: Column, window: int) -> Column:
    """Select the rightmost minimum of each sliding window, deduplicated by position."""

    def select_minima(values: Column) -> Column:
        def window_min(start: Column) -> Column:
            elements = _window_elements(values, start, window)
            return F.least(*elements) if window > 1 else elements[0]

        def find_rightmost(min_hash: Column, start: Column) -> Column:
            positions = [start + offset for offset in range(window - 1, 0, -1)]
            return F.coalesce(
                *(F.when(F.get(values, i) == min_hash, i) for i in positions), start
            )

        def to_struct(position: Column) -> Column:
            return F.struct(position.alias("position"), values[position].alias("hash"))

        minima = F.transform(_starts(values, window), window_min)
        return F.transform(
            F.array_distinct(F.transform(minima, find_rightmost)), to_struct
        )

    return let(hashes, select_minima)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    n_shared = F.size(F.array_intersect(left_hashes, right_hashes))
    return F.coalesce(
        F.try_divide(n_shared, F.size(F.array_union(left_hashes, right_hashes))),
        F.lit(1.0),
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs (decimal and hexadecimal)."""
    formatted = F.transform(
        entries, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return F.array_join(formatted, ",")


def _starts(values: Column, width: int) -> Column:
    """Return each sliding window's start index. A short, non-empty array counts as one window."""
    last_start = F.greatest(F.size(values) - width, F.lit(0))
    return F.when(F.size(values) > 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def _window_elements(values: Column, start: Column, width: int) -> list[Column]:
    """Return a window's elements, null past the end. Indexing is cheaper than slicing."""
    return [
        F.get(values, start + offset if offset else start) for offset in range(width)
    ]
