import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.llm import substring_dedup
from starcast.llm.arrays import lengths_to_offsets
from starcast.llm.substring_dedup import remove_repeats
from starcast.llm.suffix_array import build_suffix_arrays
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_dirty_rows,
)

small_alphabet_bytes = st.text("ab\0", max_size=60).map(str.encode)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(small_alphabet_bytes | st.binary(max_size=40), min_size=1, max_size=6))
@example([b"graindraining", b"", b"a" * 300, b"ab" * 100 + b"a", b"\xff\0" * 9])
def test_suffix_arrays_match_naive_sort(texts):
    lengths = np.array([len(text) for text in texts])
    expected = [
        offset + start
        for offset, text in zip(lengths_to_offsets(lengths), texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert (
        list(build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths))
        == expected
    )


def assert_equals_brute_force(docs_df, texts, window=100, **options):
    rows = index_by_id(remove_repeats(docs_df, window, **options))
    expected = brute_force.remove_duplicate_spans(texts, window)
    assert {doc_id: (row.spans, row.kept) for doc_id, row in rows.items()} == expected
    assert all(
        row.n_bytes == len((texts[doc_id] or "").encode())
        for doc_id, row in rows.items()
    )


@pytest.mark.parametrize("window", [100, 45])
def test_splits_skewed_keys_without_changing_results(spark, monkeypatch, window):
    original_search = substring_dedup._search_groups
    max_group_sizes = []

    def search_spy(segments_df, *args):
        max_group_sizes.append(
            segments_df.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return original_search(segments_df, *args)

    monkeypatch.setattr(substring_dedup, "_search_groups", search_spy)
    rng = random.Random(window)
    passage = generate_text("passage", 60)
    texts = [replace_random_words(passage, seed, 2) for seed in range(30)]
    for seed in range(120):
        excerpt = passage[rng.randrange(30) :][: window - 15 + seed % 30]
        texts.append(
            f"{generate_text(seed, 9)}{excerpt}{generate_text(-seed, seed % 9)}"
        )
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(20)]
    texts += ["x" * size for size in (window - 1, window, window, window + 1)]
    rng.shuffle(texts)

    texts = dict(enumerate(texts))
    assert_equals_brute_force(documents(spark, texts), texts, window, group_segments=3)
    assert len(max_group_sizes) > 1
    assert max(max_group_sizes) == 3


def test_edge_case_rows(spark):
    assert_equals_brute_force(
        with_dirty_rows(documents(spark, EDGE_CASE_TEXTS)), EDGE_CASE_TEXTS
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, {})).collect() == []


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(ValueError, match="at least"):
        remove_repeats(documents(spark, {}), window=8)
