"""Incremental merges of overlapping, out-of-order batches match a full rebuild."""

import random

import pytest

from starcast import ITEM, USER
from starcast.incremental import IdIndexStore, RatingMeanStore
from starcast.operators.ratings import id_means
from tests.support import (
    PAIRS_SCHEMA,
    assert_same_rows,
    create_df,
    random_triples,
    create_ratings_df,
)

HISTORY = random_triples(11, users=30, businesses=20, size=200)
FEED = random_triples(12, users=36, businesses=24, size=30)


def events(spark, triples, first_id=0):
    rows = [(event_id, *triple) for event_id, triple in enumerate(triples, first_id)]
    return create_df(
        spark, rows + rows[:2], f"event_id long, {PAIRS_SCHEMA}, stars double"
    )


def make_overlapping_batches(spark):
    """Return three feed batches: the later events, an overlapping earlier batch and a full replay."""
    return [
        events(spark, FEED[start:end], start)
        for start, end in [(15, 30), (0, 20), (0, 30)]
    ]


def test_incremental_means_match_full_rebuild(spark, tmp_path):
    store = RatingMeanStore(spark, str(tmp_path))
    for batch in make_overlapping_batches(spark):
        store.merge(batch)
        store.load_history(create_ratings_df(spark, HISTORY))
    assert_same_rows(
        store.read().collect(),
        id_means(create_ratings_df(spark, HISTORY + FEED)).collect(),
    )


def test_id_indices_are_stable_and_contiguous(spark, tmp_path):
    store = IdIndexStore(spark, str(tmp_path))
    previous_rows = set()
    for batch in [create_ratings_df(spark, HISTORY), *make_overlapping_batches(spark)]:
        store.merge(batch)
        rows = store.read().collect()
        assert previous_rows <= set(rows)
        previous_rows = set(rows)

    for axis, position in [("user", 0), ("item", 1)]:
        ids = {triple[position] for triple in HISTORY + FEED}
        assert sorted(row.id for row in rows if row.axis == axis) == sorted(ids)
        assert sorted(row.idx for row in rows if row.axis == axis) == list(
            range(len(ids))
        )
