import random

import numpy as np
import pytest

from starcast.llm import maxent
from starcast.llm.language_model import LanguageModel
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_dirty_rows,
)


def make_skip_gram_text(seed):
    """Generate text in which each word depends only on the word two positions earlier."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(20), rng.randrange(20)]
    while len(word_ids) < 60:
        word_ids.append((word_ids[-2] + rng.choice([1, 2])) % 20)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_probabilities_sum_to_one_and_counts_approximate_gradient():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, maxent.WEIGHTS_SHAPE).astype(np.float32)
    prior = rng.integers(1, 50, maxent.NUM_SYMBOLS).astype(float)
    predictor = maxent.Predictor(weights, prior)

    sequences = np.array([[5, 700, 9, symbol] for symbol in range(maxent.NUM_SYMBOLS)])
    gains = predictor.gains(sequences.ravel(), np.full(len(sequences), 4))[3::4]
    assert 10**gains @ prior / prior.sum() == pytest.approx(1, abs=1e-5)

    lengths = np.arange(1, 1000)
    batch = rng.choice([5, 9, 700], lengths.sum()), lengths
    counts = np.zeros((2, *weights.shape), np.float32)
    predictor.tally(*batch, counts)
    # Perturb only unobserved features, so the derivative depends solely on the expected counts.
    perturbation = ((counts[0] == 0) * (weights > 0) * 0.01).astype(np.float32)
    gain_plus, gain_minus = (
        maxent.Predictor(weights + step, prior).gains(*batch).sum()
        for step in (perturbation, -perturbation)
    )
    derivative = ((counts[0] - counts[1]) * perturbation).sum()
    assert np.log(10) * (gain_plus - gain_minus) / 2 == pytest.approx(
        derivative, rel=0.003
    )


def test_levels_are_processed_sequentially():
    predictor = maxent.Predictor(
        np.ones(maxent.WEIGHTS_SHAPE, np.float32), np.ones(maxent.NUM_SYMBOLS)
    )
    symbols = np.arange(3 * maxent.CHUNK_SIZE)
    levels = [
        chunk.level
        for chunk in predictor._choices(symbols, np.array([len(symbols)]), None)
    ]
    assert levels == sorted(levels)
    assert set(levels) == set(range(maxent.NUM_LEVELS))


def test_untrained_model_samples_same_counts_without_weight_lookup():
    rng = np.random.default_rng(0)
    prior = rng.integers(0, 3, maxent.NUM_SYMBOLS).astype(float)
    lengths = np.arange(1, 200)
    symbols = rng.choice(np.flatnonzero(prior), lengths.sum())
    # A weight of 1e-20 is nonzero, but its factor still rounds to exactly 1.
    untrained, near_zero = (
        maxent.Predictor(np.full(maxent.WEIGHTS_SHAPE, weight, np.float32), prior)
        for weight in (0, 1e-20)
    )
    del untrained._factors
    counts = np.zeros((2, 2, *maxent.WEIGHTS_SHAPE), np.uint32)
    for predictor, predictor_counts in zip((untrained, near_zero), counts):
        predictor.tally(symbols, lengths, predictor_counts)
    assert counts[0, 1].any()
    assert np.array_equal(*counts)


def test_context_improves_unseen_text_scores_regardless_of_partitioning(spark):
    train_df = documents(
        spark, {seed: make_skip_gram_text(seed) for seed in range(300)}
    )
    model = LanguageModel.fit(train_df)
    assert np.allclose(
        LanguageModel.fit(train_df.repartition(3)).weights, model.weights, atol=1e-3
    )

    words = make_skip_gram_text("unseen").split()
    texts = {
        1: " ".join(words),
        2: " ".join(random.Random(0).sample(words, len(words))),
    }
    rows = index_by_id(model.score(documents(spark, texts)))
    assert rows[1].base_score == pytest.approx(rows[2].base_score)
    assert rows[1].score > rows[1].base_score + 0.5 * len(words)
    assert rows[2].score < rows[2].base_score


def test_rare_words_with_shared_prefix_are_distinct_contexts(spark):
    filler = " ".join(f"w{i}" for i in range(1500))
    lines = [filler] * 50 + ["neighbourhood left", "neighbourly right"] * 40
    lines += ["left", "right"] * 99
    model = LanguageModel.fit(documents(spark, dict(enumerate(lines))))
    bigrams = [
        "neighbourhood left",
        "neighbourly left",
        "neighbourly right",
        "neighbourhood right",
    ]
    rows = index_by_id(model.score(documents(spark, dict(enumerate(bigrams)))))
    assert rows[0].score > rows[1].score + 0.2
    assert rows[2].score > rows[3].score + 0.2


def test_context_disambiguates_rare_words_in_same_bin(spark):
    filler = " ".join(f"w{i}" for i in range(1500))
    bigrams = [
        "quiet neighbourhood",
        "quiet neighbourly",
        "very neighbourly",
        "very neighbourhood",
    ]
    train_texts = dict(enumerate([filler] * 150 + bigrams[::2] * 120))
    model = LanguageModel.fit(documents(spark, train_texts))

    texts = dict(enumerate([*bigrams, "w7 W8 unheard-of w9 w3", None]))
    scores = {
        doc_id: row.score
        for doc_id, row in index_by_id(model.score(documents(spark, texts))).items()
    }
    assert scores[0] > scores[1] + 0.2
    assert scores[2] > scores[3] + 0.2
    assert scores == pytest.approx(
        brute_force.log_probabilities(model, train_texts, texts), abs=1e-5
    )


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    train_texts = {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 2**63 - 1
    }
    texts = EDGE_CASE_TEXTS | {1: generate_text(1, 50, "north"), 2: "TIE a É é"}
    expected = brute_force.unigram_scores(train_texts, texts)
    scores = []
    for max_common_words in (20, 10**6):
        model = LanguageModel.fit(
            with_dirty_rows(documents(spark, train_texts)), max_common_words
        )
        assert 0 < len(model.common) <= max_common_words
        rows = index_by_id(model.score(with_dirty_rows(documents(spark, texts))))
        assert {doc_id: row[1:4] for doc_id, row in rows.items()} == {
            doc_id: pytest.approx(values) for doc_id, values in expected.items()
        }
        scores.append({doc_id: row.score for doc_id, row in rows.items()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)
    assert all(-np.inf < score < 0 for score in scores[0].values())


def test_handles_empty_input(spark):
    model = LanguageModel.fit(documents(spark, {}))
    assert model.score(documents(spark, {})).collect() == []
    assert model.score(documents(spark, {1: "two words"})).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
