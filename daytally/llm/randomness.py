"""Statistical tests of whether a token is uniformly random, using built-in Spark functions.

Each test returns a p-value. It is uniformly distributed on [0, 1] for random tokens, and near 0 for
words, identifiers, counters and placeholders.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.arrays import let
from daytally.llm.expressions import collection_literal


@dataclass(frozen=True)
class Encoding:
    """A binary-to-text encoding: the regex that detects it and its character classes."""

    pattern: str
    classes: tuple[str, ...]


_ALPHANUMERIC_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase)

# The first matching pattern determines the encoding. Single-case tokens without digits are tested
# against the full alphanumeric alphabet, which is how ordinary words are detected as non-random.
ENCODINGS = {
    "hex": Encoding("^[0-9a-f]+$", (string.digits, "abcdef")),
    "upper hex": Encoding("^[0-9A-F]+$", (string.digits, "ABCDEF")),
    "base32": Encoding("^(?=.*[2-7])[A-Z2-7]+$", ("234567", string.ascii_uppercase)),
    "base36": Encoding(
        "^(?=.*[0-9][a-z])[0-9a-z]+$", (string.digits, string.ascii_lowercase)
    ),
    "upper base36": Encoding("^(?=.*[0-9][A-Z])[0-9A-Z]+$", _ALPHANUMERIC_CLASSES[:2]),
    "base62": Encoding("^[0-9A-Za-z]+$", _ALPHANUMERIC_CLASSES),
    "base64": Encoding(
        "^[0-9A-Za-z+/]+$", ("+/" + string.digits, *_ALPHANUMERIC_CLASSES[1:])
    ),
    "base64url": Encoding(
        "^[0-9A-Za-z_-]+$", ("-_" + string.digits, *_ALPHANUMERIC_CLASSES[1:])
    ),
}


def infer_encoding(token: Column) -> Column:
    """Return the name of the token's encoding, or null for a plain number or mixed encodings."""
    matches = (
        F.when(token.rlike(spec.pattern), name) for name, spec in ENCODINGS.items()
    )
    return F.when(token.rlike("[A-Za-z]"), F.coalesce(*matches))


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return p-values for symbol uniformity, class uniformity, runs and serial correlation."""
    classes_by_encoding = {name: spec.classes for name, spec in ENCODINGS.items()}
    classes = collection_literal(classes_by_encoding, "map<string, array<string>>")[
        encoding
    ]

    def compute_p_values(alphabet: Column) -> Column:
        size = F.length(alphabet)
        # Standardize each symbol's position in the alphabet to mean 0 and variance 1.
        values = F.transform(
            F.split(token, ""),
            lambda symbol: (F.position(symbol, alphabet) - (size + 1) / 2)
            / F.sqrt((size * size - 1) / 12),
        )
        return F.concat(
            F.array(_uniformity_test(token, F.split(alphabet, ""), size)),
            F.array(_uniformity_test(token, classes, size)),
            let(
                let(values, _adjacent_products),
                lambda x: F.array(_runs(x), _serial_correlation_test(x)),
            ),
        )

    return let(F.array_join(classes, ""), compute_p_values)


def combine_p_values(p_values: Column) -> Column:
    """Combine p-values with the Bonferroni correction, which is valid for dependent tests."""
    return let(
        p_values, lambda arr: F.least(F.array_min(arr) * F.size(arr), F.lit(1.0))
    )


def _uniformity_test(token: Column, bins: Column, alphabet_size: Column) -> Column:
    """Run Pearson's chi-squared test, where each bin is a string of the symbols it counts."""

    def add_bin_term(statistic: Column, symbols: Column) -> Column:
        rest = F.aggregate(
            F.split(symbols, ""), token, lambda acc, symbol: F.replace(acc, symbol)
        )
        observed = F.octet_length(token) - F.octet_length(rest)
        expected = F.octet_length(token) / alphabet_size * F.length(symbols)
        return statistic + F.pow(observed - expected, 2) / expected

    dof = F.size(bins) - 1
    # Wilson-Hilferty transformation: the cube root of a chi-squared variable is nearly normal.
    root = F.cbrt(F.aggregate(bins, F.lit(0.0), add_bin_term) / dof)
    variance = 2 / (9 * dof)
    return let((root - 1 + variance) / F.sqrt(variance), _normal_tail)


def _adjacent_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)), lambda value, i: value * values[i]
    )


def _runs(products: Column) -> Column:
    """Return the runs test p-value for the lower and upper halves of the alphabet.

    In a random token, each subsequent symbol starts a new run with probability 0.5.
    """
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return _two_sided_p_value(
        (2 * sign_changes - F.size(products)) / F.sqrt(F.size(products))
    )


def _serial_correlation_test(products: Column) -> Column:
    """Return the p-value for the lag-1 autocorrelation of the symbols."""
    total = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return _two_sided_p_value(total / F.sqrt(F.size(products)))


def _two_sided_p_value(z: Column) -> Column:
    return 2 * let(F.abs(z), _normal_tail)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) within 0.3% relative error (Börjesson and Sundberg, 1979)."""
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    return F.when(z >= 0, tail).otherwise(1 - tail)
