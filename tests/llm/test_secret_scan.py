"""Tests for secret scanning. All keys, tokens and passwords are dummy values."""

import base64
import math
import random
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import pytest

from starcast.llm.randomness import ALPHABETS, run_randomness_tests
from tests.support import create_df

NON_SECRET_STRINGS = [
    "internationalisierungsstrategien",
    "SOME_VERY_LONG_CONSTANT_NAME_2",
    "/usr/local/share/applications/editor",
    "how-to-bake-bread-in-10-steps",
    "AbstractSingletonProxyFactoryBean",
    "chapter00012appendix",
    "0123456789" * 4,
    "deadbeef" * 3,
    base64.b64encode(b"plain words, said again and again. " * 20).decode(),
]


def random_token(seed, encoding, length):
    return "".join(
        random.Random(f"{encoding}{seed}").choices(ALPHABETS[encoding], k=length)
    )


def group_of(symbol):
    is_common = symbol.lower() in "01234etaoinsrhldcu"
    return symbol.isupper(), symbol.islower(), symbol.isdigit(), is_common


def test_randomness_statistics_match_reference_formulas(spark):
    tokens = {random_token(0, encoding, 300): encoding for encoding in ALPHABETS} | {
        "ab" * 20: "hex"
    }
    for row in run_randomness_tests(
        create_df(spark, [(token,) for token in tokens], "token string")
    ).collect():
        alphabet = ALPHABETS[tokens[row.token]]
        symbols, base = [alphabet.index(symbol) for symbol in row.token], len(alphabet)
        counts, expected_count, mean = (
            Counter(symbols),
            len(symbols) / base,
            (base - 1) / 2,
        )
        chi_squared = sum(
            (counts[symbol] - expected_count) ** 2 / expected_count
            for symbol in range(base)
        )
        variance = 2 / (9 * (base - 1))
        sqrt_n_pairs = math.sqrt(len(symbols) - 1)
        lag_products = [(a - mean) * (b - mean) for a, b in pairwise(symbols)]
        common_chars = "01234etaoinsrhldcuETAOINSRHLDCU" if base in (10, 26) else ""
        char_classes = [
            (c.isupper(), c.islower(), c.isdigit(), c in common_chars) for c in alphabet
        ]
        p_same_pair, p_same_triple = (
            sum((n / base) ** k for n in Counter(char_classes).values()) for k in (2, 3)
        )
        excess_transitions = sum(
            (char_classes[a] != char_classes[b]) - (1 - p_same_pair)
            for a, b in pairwise(symbols)
        )
        z_scores = [
            ((chi_squared / (base - 1)) ** (1 / 3) - 1 + variance)
            / math.sqrt(variance),
            excess_transitions
            / math.sqrt(
                p_same_pair * (1 - p_same_pair) + 2 * (p_same_triple - p_same_pair**2)
            )
            / sqrt_n_pairs,
            sum(lag_products) / ((base**2 - 1) / 12) / sqrt_n_pairs,
        ]
        assert row.encoding == tokens[row.token]
        assert row.departure == pytest.approx(math.hypot(*z_scores))

        observed, group_sizes = (
            Counter(map(group_of, text)) for text in (row.token, alphabet)
        )
        group_chi_squared = sum(
            (observed[group] - size * expected_count) ** 2 / (size * expected_count)
            for group, size in group_sizes.items()
        )
        variance = 2 / (9 * (len(group_sizes) - 1))
        imbalance = (
            (group_chi_squared / (len(group_sizes) - 1)) ** (1 / 3) - 1 + variance
        ) / math.sqrt(variance)
        assert row.imbalance == pytest.approx(imbalance)
