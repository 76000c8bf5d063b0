"""Tests for secret scanning, using Python regexes and injected tokens. All credentials are fake."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import queries, randomness

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
STRUCTURED_STRINGS = [
    "internationalizationlocalization",
    "AbstractSingletonProxyFactoryBean",
    "THISISAVERYLONGHEADLINEINCAPITALS",
    "org/2024/03/a-rather-long-article-slug",
    "0123456789abcdef0123456789abcdef0123456789abcdef",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "12345678901234567890123",
    "------------------------",
]


def find_known_spans(text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, min_length) in enumerate(KNOWN_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def test_randomness_p_values_match_reference_formulas(spark):
    token = "".join(random.Random(3).choices("0123456789abcdef", k=64))
    centered_values = np.array([int(symbol, 16) for symbol in token]) - 7.5
    lag_products = centered_values[1:] * centered_values[:-1] / 21.25
    z_scores = [
        (sum(map(str.isdigit, token)) - 40) / math.sqrt(15),
        (2 * (lag_products < 0).sum() - 63) / math.sqrt(63),
        lag_products.sum() / math.sqrt(63),
    ]
    chi_square = sum(
        (token.count(symbol) - 4) ** 2 / 4 for symbol in "0123456789abcdef"
    )
    null_distribution = np.random.default_rng(0).chisquare(15, 200_000)
    expected = [
        (null_distribution > chi_square).mean(),
        *(math.erfc(abs(z) / 2**0.5) for z in z_scores),
    ]
    p_values = randomness.run_randomness_tests(
        F.lit(token), randomness.infer_encoding(F.lit(token))
    )
    assert spark.range(1).select(p_values).first()[0] == pytest.approx(
        expected, abs=0.025
    )
