"""Tests for detecting and collapsing periodic runs. The repetitive texts are synthetic."""

from bisect import insort
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import maximal_pairs
from starcast.llm.maximal_pairs import find_periodic_runs
from starcast.llm.periodic import collapse_runs
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_dirty_rows,
)

repeated_patterns = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 6)
)


def find_runs(symbols, min_length=12):
    return [
        tuple(run) for run in find_periodic_runs(np.array(symbols), min_length).tolist()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(repeated_patterns, max_size=8),
    st.integers(1, 3),
    st.sampled_from([2, 3, 7, 12]),
)
def test_runs_match_brute_force(patterns, n_copies, min_length):
    symbols = [
        symbol for pattern, repeats in patterns for symbol in pattern * repeats
    ] * n_copies
    assert find_runs(symbols, min_length) == brute_force.periodic_runs(
        symbols, min_length
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(repeated_patterns, max_size=8),
    st.integers(1, 4),
    st.sampled_from([1, 2, 3]),
)
def test_runs_are_independent_of_block_size(patterns, n_copies, block_size):
    symbols = [
        symbol for pattern, repeats in patterns for symbol in pattern * repeats
    ] * n_copies
    with patch.object(maximal_pairs, "BLOCK_POSITIONS", block_size):
        assert find_runs(symbols, 2) == brute_force.periodic_runs(symbols, 2)


def test_block_size_stays_bounded_for_long_single_word_runs(monkeypatch):
    def bounded_insort(block, position):
        assert len(block) <= maximal_pairs.BLOCK_POSITIONS
        insort(block, position)

    monkeypatch.setattr(maximal_pairs, "insort", bounded_insort)
    symbols = [symbol for separator in (1, 2, 3) for symbol in [0] * 5000 + [separator]]
    assert find_runs(symbols) == [(start, 5000, 1) for start in (0, 5001, 10_002)]


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 2000:
        previous, word = word, word + previous
    assert find_runs(word) == brute_force.periodic_runs(word)


def test_phrase_with_many_distinct_prefixes_avoids_quadratic_time():
    symbols = [
        symbol
        for prefix in range(6, 30_006)
        for symbol in (prefix, *range(6), *range(6))
    ]
    assert find_runs(symbols) == [
        (start, 12, 6) for start in range(1, len(symbols), 13)
    ]


def test_collapses_each_run_to_first_period(spark):
    texts = {
        1: "go " * 11,
        2: "go " * 12,
        3: "go\n" * 5 + "go\t " * 8 + "stop",
        4: f"{generate_text(1, 9)} " + ("la " * 13 + "di da ") * 3 + "la la Di",
        5: "a b " * 6 + "c a b " * 4,
    }
    rows = index_by_id(collapse_runs(documents(spark, texts).coalesce(1)))
    assert [rows[doc_id].collapsed for doc_id in (1, 2, 3)] == [
        texts[1].strip(),
        "go",
        "go stop",
    ]
    for doc_id, row in rows.items():
        words = brute_force.words(texts[doc_id])
        assert row.runs == brute_force.periodic_runs(words)
        assert row.collapsed == brute_force.collapsed(words, row.runs)
        assert row.n_words - row.n_dropped == len(row.collapsed.split())


def test_edge_case_rows(spark):
    texts = EDGE_CASE_TEXTS | {1: f"{LONG_TEXT} {LONG_TEXT}", 2: "é " * 200_000}
    rows = index_by_id(collapse_runs(with_dirty_rows(documents(spark, texts))))
    assert rows.pop(1)[3:] == ([(0, 240_000, 120_000)], LONG_TEXT)
    assert rows.pop(2)[3:] == ([(0, 200_000, 1)], "é")
    assert {doc_id: row[3:] for doc_id, row in rows.items()} == {
        doc_id: ([], " ".join(brute_force.words(text)))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_input_and_invalid_min_words(spark):
    assert collapse_runs(documents(spark, {})).collect() == []
    assert collapse_runs(documents(spark, {1: None})).collect() == [(1, 0, 0, [], "")]
    with pytest.raises(ValueError):
        collapse_runs(documents(spark, {}), min_words=1)
