"""Detect randomly generated tokens with statistical tests implemented as column expressions.

A token's encoding is the first entry of `ALPHABETS` that contains all its characters. Three tests
compare the token with independent, uniform draws from that alphabet, each producing a z-score:

- uniformity: Pearson's chi-squared over the alphabet, using the Wilson-Hilferty transformation;
- runs: how often the token switches between digits, uppercase, lowercase and punctuation, or
  between the two halves of an alphabet that has only one of these character classes;
- serial correlation between adjacent symbols.

Their Euclidean norm is the token's `departure`. It stays near 1.5 for a random token of any length,
but grows with the square root of the length for natural text. Short tokens have few symbols per
chi-squared cell, so uniformity is also tested over `SYMBOL_GROUPS` and reported as `imbalance`.

The baseline for natural text is estimated from the corpus, per encoding and length bucket. This
gives a p-value for the null hypothesis that a token is natural text, and the Benjamini-Hochberg
procedure controls the false discovery rate within each such family.
"""

import re
from collections.abc import Callable, Mapping
from math import fsum
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    cbrt,
    coalesce,
    col,
    count,
    create_map,
    desc_nulls_last,
    floor,
    greatest,
    hypot,
    instr,
    isnotnull,
    least,
    length,
    lit,
    log2,
    percentile,
    replace,
    split,
    sqrt,
    substring,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

FALSE_DISCOVERY_RATE = 0.05

# Alphabets used to encode keys. Each precedes its supersets, and letter-only alphabets come early
# so that the many long words in a corpus are tested separately from tokens with digits.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# The departure of natural text is at least this factor times the square root of its length. In
# alphabets with few or no digits, natural text is harder to distinguish from random text.
NATURAL_TEXT_DEPARTURE = (
    dict.fromkeys(ALPHABETS, 0.7)
    | dict.fromkeys(("lower", "upper", "base32"), 0.55)
    | {"letters": 0.45}
)

# The half of the digits and the half of the letters that are most frequent in natural text.
FREQUENT_SYMBOLS = "01234etaoinsrhldcu"

# Punctuation, plus the frequent and rare halves of the digits, uppercase and lowercase letters.
SYMBOL_GROUPS = ["+/_-"] + [
    "".join(
        symbol
        for symbol in char_class
        if (symbol.lower() in FREQUENT_SYMBOLS) == is_common
    )
    for char_class in (digits, ascii_uppercase, ascii_lowercase)
    for is_common in (True, False)
]

# About one random token in a thousand exceeds these thresholds.
MAX_DEPARTURE = 4.0
MAX_IMBALANCE = 3.5

# Estimating a family's natural-text baseline requires this many tokens above
# `INFORMATIVE_DEPARTURE`, a threshold that excludes 90% of random tokens.
MIN_INFORMATIVE_TOKENS = 200
INFORMATIVE_DEPARTURE = 2.5

# Evidence is quantized to fractions of a standard deviation so that its histogram has a fixed size.
EVIDENCE_STEP = 0.05
EVIDENCE_STEPS = 160


def run_randomness_tests(df: DataFrame) -> DataFrame:
    """Add `encoding`, `n_symbols`, `departure` and `imbalance` columns for the `token` column.

    Tokens need at least two symbols. `departure` is null if the token is null or fits no alphabet.
    """
    encoding_cases = [
        when(col("token").rlike(rf"\A[{re.escape(alphabet)}]+\z"), name)
        for name, alphabet in ALPHABETS.items()
    ]
    symbols = transform(
        split("token", ""), lambda symbol: instr("_alphabet", symbol) - 1
    )
    scores = (_uniformity_score(), _runs_score(), _serial_correlation_score())
    return (
        df.withColumns(
            {"encoding": coalesce(*encoding_cases), "n_symbols": length("token")}
        )
        .withColumn("_alphabet", _lookup_by_encoding(ALPHABETS))
        .withColumns({"_symbols": symbols, "_base": length("_alphabet")})
        .withColumn("departure", sqrt(sum(score**2 for score in scores)))
        .withColumn("imbalance", _imbalance_score())
        .drop("_alphabet", "_symbols", "_base")
    )


def select_random_tokens(
    scored: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Filter the output of `run_randomness_tests` to random tokens. Scans the input more than once.

    A family is an encoding and a power-of-two length bucket. A token's evidence is how far it
    scores below natural text, according to either `NATURAL_TEXT_DEPARTURE` or its family's
    estimated baseline, whichever gives more. Short tokens give weak evidence, so they are only
    reported when random tokens are common in their family.
    """
    overall = hypot("departure", "imbalance")
    bucketed = scored.withColumns(
        {"_band": floor(log2("n_symbols")), "_overall": overall}
    )
    sqrt_n = sqrt("n_symbols")
    departure = col("departure")
    margin = _lookup_by_encoding(NATURAL_TEXT_DEPARTURE) * sqrt_n - departure
    empirical_margin = (col("_typical") * sqrt_n - overall) / greatest(
        col("_spread") * sqrt_n, lit(1)
    )
    steps = least(
        floor(greatest(margin, empirical_margin) / EVIDENCE_STEP), lit(EVIDENCE_STEPS)
    )
    is_candidate = (
        (margin >= 0)
        & (departure <= MAX_DEPARTURE)
        & (col("imbalance") <= MAX_IMBALANCE)
    )

    # Both broadcast tables have at most one row per alphabet and length bucket.
    with_evidence = bucketed.join(
        broadcast(_estimate_text_baseline(bucketed)), ["encoding", "_band"], "left"
    )
    with_evidence = with_evidence.withColumn(
        "_evidence", when(is_candidate, steps.cast("int"))
    )

    family_window = Window.partitionBy("encoding", "_band")
    rank = F.sum("count").over(family_window.orderBy(desc_nulls_last("_evidence")))
    p_values = [
        NormalDist().cdf(-step * EVIDENCE_STEP) for step in range(EVIDENCE_STEPS + 1)
    ]
    is_significant = lit(p_values)[col("_evidence")] <= rate * rank / F.sum(
        "count"
    ).over(family_window)
    histogram = with_evidence.groupBy("encoding", "_band", "_evidence").count()
    significant_bins = histogram.withColumn("passes", is_significant).where("passes")

    thresholds = broadcast(
        significant_bins.groupBy("encoding", "_band").agg(
            F.min("_evidence").alias("_bar")
        )
    )
    random_tokens = with_evidence.join(thresholds, ["encoding", "_band"]).where(
        col("_evidence") >= col("_bar")
    )
    return random_tokens.select(*scored.columns)


def _estimate_text_baseline(bucketed: DataFrame) -> DataFrame:
    """Estimate each family's median (`_typical`) and lower `_spread` of score / sqrt(length).

    Both come from a histogram with a bin width of 0.01, capped at about a thousand bins.
    """
    bin_index = least(floor(100 * col("_overall") / sqrt("n_symbols")), lit(1000))
    lower, median = (
        percentile(bin_index, quantile) / 100
        for quantile in (NormalDist().cdf(-1), 0.5)
    )
    families = bucketed.where(col("departure") > INFORMATIVE_DEPARTURE).groupBy(
        "encoding", "_band"
    )
    baselines = families.agg(count("*"), median, median - lower)
    baselines = baselines.toDF("encoding", "_band", "count", "_typical", "_spread")
    return baselines.where(col("count") >= MIN_INFORMATIVE_TOKENS).drop("count")


def _lookup_by_encoding(values: Mapping[str, str | float]) -> Column:
    lookup = create_map(*[lit(part) for entry in values.items() for part in entry])
    return lookup[col("encoding")]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _normalized_adjacent_sum(
    symbols: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term_fn` over adjacent symbol pairs and divide by the square root of the pair count."""
    n_pairs = col("n_symbols") - 1
    terms = zip_with(
        F.slice(symbols, 1, n_pairs), F.slice(symbols, 2, n_pairs), term_fn
    )
    return _array_sum(terms) / sqrt(n_pairs)


def _uniformity_score() -> Column:
    n, base = col("n_symbols"), col("_base")
    squared_counts = transform(
        split("_alphabet", ""),
        lambda symbol: (n - length(replace("token", symbol))) ** 2,
    )
    return _chi_squared_to_z_score(base * _array_sum(squared_counts) / n - n, base - 1)


def _imbalance_score() -> Column:
    def count_in_group(column: str, group: str) -> Column:
        return length(column) - length(translate(column, group, ""))

    n = col("n_symbols")
    sizes = [count_in_group("_alphabet", group) for group in SYMBOL_GROUPS]
    terms = [
        try_divide(count_in_group("token", group) ** 2, size)
        for group, size in zip(SYMBOL_GROUPS, sizes)
    ]
    non_null_terms = array_compact(array(*terms))
    chi_squared = col("_base") * _array_sum(non_null_terms) / n - n
    return when(
        isnotnull("_base"),
        _chi_squared_to_z_score(chi_squared, F.size(non_null_terms) - 1),
    )


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance)


def _runs_score() -> Column:
    """Return the runs-test z-score. Overlapping pairs covary, so the variance includes triples."""
    class_labels = {
        name: _symbol_classes(alphabet) for name, alphabet in ALPHABETS.items()
    }
    p_pair, p_triple = (
        _lookup_by_encoding(
            {
                name: _same_class_probability(labels, draws)
                for name, labels in class_labels.items()
            }
        )
        for draws in (2, 3)
    )
    alphabet_labels = _lookup_by_encoding(class_labels)
    token_labels = transform(
        "_symbols", lambda symbol: substring(alphabet_labels, symbol + 1, 1)
    )
    excess_transitions = _normalized_adjacent_sum(
        token_labels, lambda a, b: p_pair - (a == b).cast("int")
    )
    return excess_transitions / sqrt(p_pair + 2 * p_triple - 3 * p_pair * p_pair)


def _same_class_probability(labels: str, draws: int) -> float:
    return fsum((labels.count(label) / len(labels)) ** draws for label in set(labels))


def _symbol_classes(alphabet: str) -> str:
    """Label each symbol with its character class. A single-class alphabet is split into halves."""
    predicates = {"d": str.isdigit, "c": str.isupper, "s": str.islower}
    labels = [
        next((label for label in predicates if predicates[label](symbol)), "-")
        for symbol in alphabet
    ]
    if len(set(labels)) == 1:
        return "".join(
            "c" if symbol in FREQUENT_SYMBOLS else "r" for symbol in alphabet.lower()
        )
    return "".join(labels)


def _serial_correlation_score() -> Column:
    base = col("_base")
    mean = (base - 1) / 2
    variance = (base * base - 1) / 12
    return (
        _normalized_adjacent_sum(col("_symbols"), lambda a, b: (a - mean) * (b - mean))
        / variance
    )
