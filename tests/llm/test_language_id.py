import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starcast.llm import language_id, mixtures
from starcast.llm.language_id import LanguageIdentifier
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    documents,
    generate_text,
    with_dirty_rows,
)
from tests.support import create_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"

TRAINING_EXAMPLES = [
    (generate_text(seed, 100, language), language)
    for language in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = TRAINING_EXAMPLES + [
        (None, "north"),
        ("unlabelled", None),
        ("123", "south"),
        ("unsure", "und"),
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return LanguageIdentifier.fit(
        with_dirty_rows(create_df(spark, rows_with_ids, LABELLED_SCHEMA))
    )


def test_em_proportions_match_grid_search():
    rng = np.random.default_rng(0)
    values = rng.normal(np.where(rng.random(2000) < 0.3, -2, 2))
    likelihoods = np.exp(-((values - np.array([[-2], [2]])) ** 2) / 2).astype(
        np.float32
    )
    best_share = max(
        np.linspace(0.01, 0.99, 99),
        key=lambda p: np.log([p, 1 - p] @ likelihoods).sum(),
    )
    shares, _ = mixtures.run_em(likelihoods, np.array([2000]))
    assert shares[:, 0] == pytest.approx([best_share, 1 - best_share], abs=0.01)


def test_predicts_single_language_for_unseen_monolingual_texts(spark, model):
    languages = dict(enumerate(list(SYLLABLES) * 30))
    texts = {
        doc_id: generate_text(f"unseen{doc_id}", 2 + doc_id, language)
        for doc_id, language in languages.items()
    }
    for doc_id, row in index_by_id(model.predict(documents(spark, texts))).items():
        assert (row.lang_pred, row.shares) == (
            languages[doc_id],
            {languages[doc_id]: 1},
        )
        assert 0.5 < row.score <= 1


def test_handles_mixed_and_unknown_languages(spark, model):
    unknown_text = "это совсем другой язык "
    texts = {
        1: f"{generate_text('x', 300, 'north')} {generate_text('x', 700, 'east')}",
        2: unknown_text * 20,
    }
    texts |= {
        3: f"{generate_text('x', 400, 'south')} {generate_text('x', 1, 'north')}",
        4: "?!",
    }
    docs_df = documents(spark, texts)
    rows = index_by_id(model.predict(docs_df))
    assert rows[1].shares == pytest.approx({"north": 0.3, "east": 0.7}, abs=0.02)
    assert rows[2].shares == {"und": 1}
    assert rows[2].lang_pred in SYLLABLES and rows[2].score < 0.05
    assert rows[3].shares == {"south": 1}
    assert set(index_by_id(model.keep(docs_df))) == {1, 3}
    assert set(index_by_id(model.keep(docs_df, ["east"]))) == {1}


def test_predictions_match_brute_force(spark, model):
    rng = random.Random(0)
    texts = {
        seed: " ".join(
            generate_text(seed, rng.choice([1, 3, 40]), language)
            for language in SYLLABLES
        )
        + " другой" * rng.choice([0, 0, 30])
        for seed in range(30)
    }
    rows = index_by_id(model.predict(documents(spark, texts)))
    for doc_id, shares in brute_force.language_shares(TRAINING_EXAMPLES, texts).items():
        assert rows[doc_id].shares == pytest.approx(shares, abs=1e-4)
        max_share = max(shares.get(language, 0) for language in SYLLABLES)
        assert rows[doc_id].score == pytest.approx(max_share, abs=1e-4)
        assert rows[doc_id].score == rows[doc_id].shares.get(rows[doc_id].lang_pred, 0)


def test_peak_memory_is_bounded_for_long_text_and_many_languages():
    log_ratios = np.random.default_rng(0).standard_normal(
        (100, language_id.BUCKETS), np.float32
    )
    batch = pa.record_batch({"doc_id": [1], "text": [f"{LONG_TEXT} " * 3]})
    tracemalloc.start()
    language_id._predict_batch(batch, pa.array(map(str, range(101))), log_ratios)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 40 * 2**20


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 "):
        LanguageIdentifier.fit(
            create_df(spark, [(1, "one", "a"), (2, "two", "b")], LABELLED_SCHEMA)
        )


def test_handles_edge_case_rows(spark, model):
    rows = index_by_id(
        model.predict(
            with_dirty_rows(documents(spark, EDGE_CASE_TEXTS | {0: "12 ́ ?!"}))
        )
    )
    assert set(rows) == {0, *EDGE_CASE_TEXTS}
    for doc_id, row in rows.items():
        if any(map(str.isalpha, EDGE_CASE_TEXTS.get(doc_id) or "")):
            assert row.lang_pred in SYLLABLES
        else:
            assert row[1:] == (0, "und", 0, {})
    assert rows[2**40][1:3] == (120_000, "south")


def test_breaks_ties_by_language_name(spark):
    docs_df = create_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    assert {
        row.lang_pred
        for row in LanguageIdentifier.fit(docs_df).predict(docs_df).collect()
    } == {"a"}


def test_handles_empty_input(spark, model):
    assert model.predict(documents(spark, {})).collect() == []
    untrained = LanguageIdentifier.fit(
        documents(spark, {}).withColumn("lang", lit("north"))
    )
    docs_df = documents(spark, {1: "word", 2: "?"})
    assert {row.lang_pred for row in untrained.predict(docs_df).collect()} == {"und"}
    assert untrained.keep(docs_df).collect() == [(1, "word")]
