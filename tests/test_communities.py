"""Partitioning blocks by community shuffles far fewer vectors and yields the same factors."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from starcast import ITEM, USER, AlsSettings, FactorModel
from starcast.operators import rating_blocks, tags
from starcast.sources.buckets import BucketSpec
from tests.support import (
    random_triples,
    create_ratings_df,
    measure_shuffle_bytes,
    with_long_ids,
)


def make_community_ratings():
    """Return ratings for small disjoint communities, a shared hot business and a user who rates only it."""
    rng = random.Random(0)
    community_ratings = [
        (f"u{community}-{user}", f"b{community}-{business}", float(rng.randint(1, 5)))
        for community in range(400)
        for user in range(20)
        for business in rng.sample(range(10), 6)
    ]
    hot_ratings = [
        (user, "famous", stars) for user, _, stars in community_ratings[::12]
    ]
    return [*community_ratings, *hot_ratings, ("guest", "famous", 2.0)]


@pytest.fixture
def many_blocks(monkeypatch):
    monkeypatch.setattr(rating_blocks, "BLOCK_RATINGS", (5000, 5000))


def build_rating_blocks(spark, triples):
    blocks = rating_blocks.RatingBlocks.arrange(
        create_ratings_df(spark, triples), len(triples), on="id"
    )
    tables = [blocks.side(axis).toArrow() for axis in (USER, ITEM)]
    return [
        rating_blocks.unpack(table[i : i + 1])
        for table in tables
        for i in range(len(table))
    ]


def test_each_vector_is_routed_to_about_one_block(spark, many_blocks):
    blocks = build_rating_blocks(spark, make_community_ratings())
    num_routes, num_ids = (
        sum(len(block[name]) for block in blocks) for name in ("routes", "id_n")
    )
    assert num_ids == 400 * 30 + 2
    assert num_routes < 1.2 * num_ids


def test_single_community_is_balanced_across_blocks(spark, many_blocks):
    blocks = build_rating_blocks(
        spark, random_triples(1, users=1000, businesses=1000, size=60_000)
    )
    assert max(len(block["owner"]) for block in blocks) < 2 * 5000


def test_multi_block_factors_match_single_block(spark, request):
    def fit():
        rows = FactorModel.fit(
            create_ratings_df(spark, make_community_ratings()),
            AlsSettings(iterations=2),
        ).table
        return np.array(
            [[row.n, row.mean, *row.factors] for row in sorted(rows.collect())]
        )

    expected = fit()
    request.getfixturevalue("many_blocks")
    assert fit() == pytest.approx(expected, abs=1e-9)


def test_ratings_are_shuffled_to_blocks_without_string_ids(
    spark, configure, many_blocks, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialize = BucketSpec.materialize
    shuffle_bytes = []

    def materialize_spy(bucket_spec, df, **options):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(bucket_spec, df, **options)

    monkeypatch.setattr(BucketSpec, "materialize", materialize_spy)
    build_rating_blocks(
        spark,
        with_long_ids(random_triples(1, users=3000, businesses=3000, size=50_000)),
    )
    assert 0 < sum(shuffle_bytes) < 150 * 50_000


def test_id_hash_collisions_do_not_change_factors(spark, many_blocks, monkeypatch):
    def fit():
        rows = FactorModel.fit(
            create_ratings_df(spark, make_community_ratings()),
            AlsSettings(iterations=1),
        ).table
        return np.array(
            [[row.n, row.mean, *row.factors] for row in sorted(rows.collect())]
        )

    expected = fit()
    monkeypatch.setattr(tags, "_hash", lambda ids: xxhash64(ids) % 1000)
    assert fit() == pytest.approx(expected, abs=1e-9)
