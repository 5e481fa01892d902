"""Run the built-in queries on the sample tables."""

import math
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from starcast.llm import corpus, queries
from starcast.llm.tokenizing import ID_TYPE
from tests.llm import brute_force
from tests.llm.samples import index_by_id
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id")


def checksum(ids):
    return zlib.crc32(np.array(ids, ID_TYPE))


def get_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.contamination_report]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_near_duplicate_classes(spark, sample_dir, docs):
    rows = index_by_id(queries.near_duplicate_classes(spark, sample_dir))
    expected = brute_force.near_duplicate_clusters(docs.text.to_dict())
    assert {doc_id: row.class_id for doc_id, row in rows.items()} == expected


def test_token_file_round_trip(spark, sample_dir, docs, encode):
    ids = docs.text.sort_index().map(lambda text: [*encode(text), 1])
    lengths = ids.map(len)
    expected = zip(ids.index, lengths.cumsum() - lengths, lengths, ids.map(checksum))
    assert_same_rows(
        queries.token_file_round_trip(spark, sample_dir).collect(), expected
    )


def test_repeated_passage_removal(spark, sample_dir, docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in brute_force.remove_duplicate_spans(
            docs.text.to_dict()
        ).items()
        for n_bytes in [len(docs.text[doc_id].encode())]
    ]
    assert_same_rows(
        queries.repeated_passage_removal(spark, sample_dir).collect(), expected
    )


def test_packed_pieces(spark, sample_dir, docs, encode):
    rows = sorted(queries.packed_pieces(spark, sample_dir).collect())
    ids = docs.text.map(lambda text: [*encode(text), 2])
    offsets = dict.fromkeys(docs.index, 0)
    for row in rows:
        start = offsets[row.doc_id]
        doc_tokens = ids[row.doc_id]
        assert row[1:5] == (
            start,
            row.length,
            checksum(doc_tokens[start:][: row.length]),
            len(doc_tokens),
        )
        offsets[row.doc_id] += row.length
    assert offsets == ids.map(len).to_dict()
    min_sequences = math.ceil(sum(row.length for row in rows) / 4096)
    assert len({row.sequence_id for row in rows}) <= min_sequences + 1


def test_toxicity_scores(spark, sample_dir, docs):
    rows = index_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    assert set(rows) == set(docs.index)
    assert (
        labels.doc_id.map(lambda doc_id: rows[doc_id].toxic) == labels.toxic
    ).mean() > 0.95


def test_toxicity_scores_on_held_out_labels(spark, sample_dir, tmp_path):
    # The smallest dataset has too few toxic documents for a holdout split.
    data_dir = Path(sample_dir).with_name("sf0.01")
    labels = pd.read_parquet(data_dir / "labels.parquet")
    held_out = labels.doc_id.map(lambda doc_id: get_fold(doc_id, 4) == 0)
    labels[~held_out].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    rows = index_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    test_labels = labels[held_out]
    positive_rate = (
        test_labels.doc_id.map(lambda doc_id: rows[doc_id].toxic)
        .groupby(test_labels.toxic)
        .mean()
    )
    assert positive_rate[1] > 0.4
    assert positive_rate[0] < 0.03


def test_language_model_scores(spark, sample_dir, docs):
    texts = docs.text.to_dict()
    train_texts = {
        doc_id: text for doc_id, text in texts.items() if get_fold(doc_id, 7) != 2
    }
    baseline = brute_force.unigram_scores(train_texts, texts)
    n_train_tokens = sum(baseline[doc_id][0] for doc_id in train_texts)
    expected = [
        (doc_id, doc_id not in train_texts, n_tokens, n_known, n_train_tokens, score)
        for doc_id, (n_tokens, n_known, score) in baseline.items()
    ]
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_language_predictions(spark, sample_dir, docs):
    rows = index_by_id(queries.language_predictions(spark, sample_dir))
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == {
        doc_id: get_fold(doc_id, 5) == 0 for doc_id in docs.index
    }
    is_correct = [
        row.lang_pred == docs.lang[doc_id]
        for doc_id, row in rows.items()
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.95


def test_quality_verdicts(spark, sample_dir, docs):
    rows = index_by_id(queries.quality_verdicts(spark, sample_dir))
    expected = docs.text.map(brute_force.text_statistics).to_dict()
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == expected

    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    eligible_labels = labels[[not rows[doc_id].base_failed for doc_id in labels.doc_id]]
    pass_rate = (
        eligible_labels.doc_id.map(lambda doc_id: rows[doc_id].kept)
        .groupby(eligible_labels.quality)
        .mean()
    )
    assert pass_rate[1] > 0.98
    assert pass_rate[0] < 0.2


def test_embedding_clusters(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").set_index("vec_id")
    vectors = embeddings.embedding.map(
        lambda vector: [math.floor(1024 * float(x)) for x in vector]
    )
    centroids, assignments = brute_force.k_means(vectors.to_dict(), k=8, seed=3)
    inertias = np.bincount(*zip(*assignments.values())).astype(int).tolist()
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, (cluster, distance) in assignments.items()
    ]
    assert_same_rows(queries.embedding_clusters(spark, sample_dir).collect(), expected)
