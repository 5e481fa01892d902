"""Run the built-in queries on edge-case and empty tables. The secret is a dummy value."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, when

from starcast.llm import queries
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_dirty_rows,
)
from tests.support import create_df

ITEMS = [
    (10, generate_text("item", 14)),
    (9, generate_text("item", 11)),
    (8, None),
    (7, "Tie, a!"),
]
TEXTS = {doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id < 0} | {
    1: f"{generate_text(1, 60)} {ITEMS[0][1]} token = not-a-real-one",
    2: generate_text(2, 60, "north"),
}

PER_DOCUMENT_QUERIES = [
    queries.near_duplicate_classes,
    queries.token_file_round_trip,
    queries.repeated_passage_removal,
    queries.exact_duplicate_groups,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.language_predictions,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Create directories of edge-case and empty tables, all with conflicting column names."""
    labels = [(1, 1, 1), (1, 1, 1), (2, None, 0), (-1, 0, None), (None, 1, 1)]
    vectors = [
        (1, [0.5] * 64),
        (1, [0.5] * 64),
        (2, None),
        (3, [0.5] * 63),
        (4, [0.5] * 64),
    ]
    lang = when(col("doc_id") > 0, "south")
    tables = {
        "documents": with_dirty_rows(documents(spark, TEXTS)).withColumn("lang", lang),
        "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_df(spark, ITEMS * 2, "item_id long, text string"),
        "embeddings": create_df(spark, vectors, "vec_id long, embedding array<float>"),
    }
    edge_case_dir, empty_dir = map(tmp_path_factory.mktemp, ("odd", "empty"))
    for name, df in tables.items():
        df = df.withColumns(
            dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "junk", "vector"], lit("other"))
        )
        df.coalesce(1).write.parquet(f"{edge_case_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty_dir}/{name}.parquet")
    return {"odd": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document_without_nulls(spark, folders, query):
    rows = index_by_id(query(spark, folders["odd"]))
    assert set(rows) == set(TEXTS)
    assert not any(None in tuple(row) for row in rows.values())


def test_contamination_report(spark, folders):
    rows = index_by_id(queries.contamination_report(spark, folders["odd"]))
    for doc_id, (n_words, hits, item_ids) in brute_force.contamination(
        TEXTS, ITEMS
    ).items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        assert rows[doc_id][1:] == (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits),
        )
    assert (rows[1].n_items, rows[-5].n_hit) == (2, 2)


def test_embedding_clusters(spark, folders):
    digest = sha256(",".join(["512"] * 64).encode()).hexdigest()
    rows = queries.embedding_clusters(spark, folders["odd"]).collect()
    assert sorted(rows) == [(vec_id, 0, 0, 0, 0, digest) for vec_id in (1, 4)]
