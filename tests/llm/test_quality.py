"""Tests for the quality rules. Both the fluent and the low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, udf

from starcast.llm.quality import QualityRules, jensen_shannon_distance, evaluate_quality
from starcast.llm.text_statistics import STATISTICS, with_statistics
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_dirty_rows,
)
from tests.support import create_df

FUNCTION_WORDS = {"south": ["el", "de", "un", "y"], "north": ["og", "er", "på", "ikke"]}


def make_fluent_text(seed, n_words, language="south"):
    """Generate text in which about half of the words are the language's function words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices([word, *FUNCTION_WORDS[language]], [10, 4, 3, 2, 1])[0]
        for word in generate_text(seed, n_words, language).split()
    )


def corpus(spark, extra_rows):
    """Build a corpus of 30 fluent texts per language, plus extra `(id, text, lang)` rows."""
    languages = list(FUNCTION_WORDS) * 30
    rows = [
        (100 + i, make_fluent_text(i, 60 + 9 * i, lang), lang)
        for i, lang in enumerate(languages)
    ]
    return create_df(spark, rows + extra_rows, "doc_id long, text string, lang string")


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é#",
        "<|>",
        "\U0001f35c",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x85",
    ]
    texts = {size: "".join(rng.choices(fragments, k=size)) for size in range(300)}
    rows = index_by_id(
        with_statistics(documents(spark, texts)).select("doc_id", *STATISTICS)
    )
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == {
        doc_id: brute_force.text_statistics(text) for doc_id, text in texts.items()
    }


def test_window_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(f"w{i}" for i in range(300_000))
    assert (
        with_statistics(documents(spark, {1: text})).select("n_repeat_words").first()[0]
        == 0
    )


def test_scans_texts_once_for_statistics_and_once_for_terms(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    rows = index_by_id(
        evaluate_quality(corpus(spark, []).withColumn("text", count_reads("text")))
    )
    assert read_count.value == 2 * len(rows) == 120


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([0.5, 0.5, 0], [0.1, 0.9, 0]),
    ]
    df = create_df(spark, pairs, "p array<double>, q array<double>")
    actual = [
        row[0] for row in df.select(jensen_shannon_distance(df.p, df.q)).collect()
    ]
    assert actual == pytest.approx(
        [1, 0, brute_force.jensen_shannon_distance(*pairs[2])]
    )


def test_distances_use_weighted_mean_histograms_as_reference(spark):
    texts = {seed: make_fluent_text(seed, 200 + seed) for seed in range(12)}
    docs_df = documents(spark, texts).withColumn("lang", lit("south"))
    rows = index_by_id(
        evaluate_quality(
            docs_df, QualityRules(common_words=4, min_reference_documents=1)
        )
    )

    families = [row.family for row in sorted(with_statistics(docs_df).collect())]
    weights = [1 / families.count(family) for family in families]
    word_counts = [Counter(text.split()) for text in texts.values()]
    common_counts = [
        [counter[word] for word in FUNCTION_WORDS["south"]] for counter in word_counts
    ]
    histograms = {
        "word_distance": [
            [*common, counter.total() - sum(common)]
            for common, counter in zip(common_counts, word_counts)
        ],
        "character_distance": [
            [t.count(" "), len(t) - t.count(" ")] for t in texts.values()
        ],
    }
    for column, counts in histograms.items():
        distributions = np.array(counts) / np.sum(counts, axis=1, keepdims=True)
        reference = np.average(distributions, axis=0, weights=weights)
        expected = [
            brute_force.jensen_shannon_distance(p, reference) for p in distributions
        ]
        assert [rows[doc_id][column] for doc_id in texts] == pytest.approx(
            expected, abs=1e-6
        )


def test_rejects_low_quality_texts_with_reason_and_keeps_fluent_texts(spark):
    cases = [
        (make_fluent_text(1, 300).upper(), "south", "character_distance"),
        (make_fluent_text(2, 300).replace(" ", "### "), "south", "character_distance"),
        (
            " ".join(f"{word}{word}x" for word in generate_text(3, 300).split()),
            "south",
            "word_distance",
        ),
        (make_fluent_text(4, 49), "south", "too_short"),
        (make_fluent_text(5, 50), "south", None),
        (f"{make_fluent_text(6, 40)} " * 2, "south", "repetitive"),
        (make_fluent_text(7, 300, "north"), "south", None),
        (make_fluent_text(8, 300, "north"), None, None),
        (generate_text(9, 300, "east").upper(), "east", None),
    ]
    extra_rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    rows = index_by_id(evaluate_quality(corpus(spark, extra_rows)))
    assert [rows[doc_id].reason for doc_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert rows[6].language == rows[7].language == "north"
    assert all(row.kept for doc_id, row in rows.items() if doc_id >= 100)


def test_near_duplicates_do_not_dominate_reference_distribution(spark):
    spam = make_fluent_text("spam", 400).upper()
    near_duplicates = [
        (1000 + seed, replace_random_words(spam, seed, seed % 2), "south")
        for seed in range(200)
    ]
    rows = index_by_id(evaluate_quality(corpus(spark, near_duplicates)))
    assert all(row.kept == (doc_id < 1000) for doc_id, row in rows.items())


def test_edge_case_rows(spark):
    docs_df = with_dirty_rows(
        documents(spark, EDGE_CASE_TEXTS).withColumn("lang", lit(None))
    )
    rows = index_by_id(evaluate_quality(docs_df))
    assert set(rows) == set(EDGE_CASE_TEXTS)
    for doc_id, row in rows.items():
        n_words, *_, n_repeat_words = expected = brute_force.text_statistics(
            EDGE_CASE_TEXTS[doc_id]
        )
        failed = n_words < 50 or 2 * n_repeat_words > n_words
        assert row[1:8] == (*expected, failed, not failed)


def test_empty_input(spark):
    assert (
        evaluate_quality(
            documents(spark, {}).withColumn("lang", lit("south"))
        ).collect()
        == []
    )
