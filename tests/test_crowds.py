"""With several hot keys, neighbor search stays exact while pruning most candidate pairs."""

import random
from collections import Counter
from dataclasses import asdict

import pytest

from starcast import ITEM, USER, NeighborRule, RatingMatrix
from starcast.models import neighbors
from starcast.models.neighbors import predict_from_top_raters
from starcast.operators import crowds, profiles
from starcast.operators.quick_neighbors import approx_nearest_neighbors
from starcast.operators.similarity import decode_pairs, nearest_neighbors
from starcast.sources.workspace import materialize
from tests.support import (
    PAIRS_SCHEMA,
    assert_same_rows,
    brute_force_neighbors,
    brute_force_weights,
    create_df,
    random_triples,
    create_ratings_df,
    transpose_triples,
)

RULES = [
    NeighborRule(),
    NeighborRule(direction="forward"),
    NeighborRule(k=2, min_overlap=3, full_trust_at=4),
]


def make_hot_business_ratings(num_hot_businesses):
    """Return ratings where users rate most hot businesses and a few others, and one rates all the others."""
    rng = random.Random(num_hot_businesses)
    return [
        *random_triples(1, users=200, businesses=150, size=250),
        *[("u7", f"b{i}", float(i % 5)) for i in range(150)],
        *[
            (f"u{user}", f"hot{business}", rng.choice([0.0, 3.5, 5.0]))
            for user in range(200)
            for business in range(num_hot_businesses)
            if rng.random() < 0.8
        ],
    ]


def collect_neighbors(matrix, axis, pairs, rule):
    neighbors_df = nearest_neighbors(pairs, rule).select(
        "a", "rank", "b", "n", "weight"
    )
    return decode_pairs(neighbors_df, matrix.index, axis, "a", "b").collect()


@pytest.mark.parametrize(
    ("axis", "hot", "rules"),
    [
        (USER, 2, RULES[:1]),
        (USER, 3, RULES[1:2]),
        (ITEM, 3, RULES[2:]),
        (ITEM, 4, RULES[:2]),
    ],
)
def test_neighbors_match_brute_force(
    spark, many_partitions, monkeypatch, axis, hot, rules
):
    for name, value in [
        ("MIN_HOT_RATINGS", 100),
        ("HOT_SQUARE_RATIO", 1),
        ("MAX_HOT_KEYS", 3),
    ]:
        monkeypatch.setattr(crowds, name, value)
    triples = make_hot_business_ratings(hot)
    matrix = RatingMatrix.build(
        create_ratings_df(
            spark, triples if axis == USER else transpose_triples(triples)
        )
    )

    pairs = crowds.candidate_pair_weights(matrix, axis, *rules)
    assert pairs.count() < len(brute_force_weights(triples))
    for rule in rules:
        expected = brute_force_neighbors(triples, **asdict(rule))
        assert_same_rows(collect_neighbors(matrix, axis, pairs, rule), expected)


def test_candidate_pairs_scale_linearly_for_identical_users(spark):
    users = [f"u{i:05d}" for i in range(20_000)]
    triples = [
        (user, *rating) for user in users for rating in [("b1", 1.0), ("b2", 5.0)]
    ]
    matrix = RatingMatrix.build(create_ratings_df(spark, triples))
    rule = NeighborRule(k=1, direction="forward")

    pairs = crowds.candidate_pair_weights(matrix, USER, rule)
    assert pairs.count() < 2 * len(users)
    expected = [
        (user, 1, next_user, 2, 1.0) for user, next_user in zip(users, users[1:])
    ]
    assert sorted(collect_neighbors(matrix, USER, pairs, rule)) == expected


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(crowds, "MIN_HOT_RATINGS", 100)
    monkeypatch.setattr(crowds, "HOT_SQUARE_RATIO", 1)


@pytest.mark.parametrize(("hot", "rule"), [(12, RULES[1]), (30, RULES[0])])
def test_neighbors_are_exact_with_many_hot_keys_across_shards(
    spark, monkeypatch, hot, rule
):
    monkeypatch.setattr(crowds, "MIN_HOT_RATINGS", 60)
    monkeypatch.setattr(crowds, "HOT_SQUARE_RATIO", 1)
    monkeypatch.setattr(profiles, "SHARD_ROWS", 64)
    # Even-numbered users rate few hot businesses, so they have perfectly correlated neighbors.
    rng = random.Random(0)
    triples = [
        triple
        for triple in make_hot_business_ratings(hot)
        if int(triple[0][1:]) % 2 or rng.random() < 0.2
    ]
    matrix = RatingMatrix.build(create_ratings_df(spark, triples))

    pairs = materialize(crowds.candidate_pair_weights(matrix, USER, rule))
    assert pairs.count() < len(brute_force_weights(triples)) / 5
    expected = brute_force_neighbors(triples, **asdict(rule))
    assert_same_rows(collect_neighbors(matrix, USER, pairs, rule), expected)


@pytest.mark.parametrize("rule", RULES[:2])
def test_hot_key_handling_does_not_change_top_rater_predictions(spark, request, rule):
    matrix = RatingMatrix.build(create_ratings_df(spark, make_hot_business_ratings(3)))
    targets = ["hot0", "hot2", "b0", "b1", "b40"]
    requests = create_df(
        spark,
        [(f"u{user}", target) for user in range(200) for target in targets],
        PAIRS_SCHEMA,
    )
    expected = predict_from_top_raters(matrix, USER, requests, rule).collect()
    request.getfixturevalue("small_crowds")
    assert_same_rows(
        predict_from_top_raters(matrix, USER, requests, rule).collect(), expected
    )


def test_approx_neighbors_are_close_to_exact_with_hot_keys(spark, small_crowds):
    matrix = RatingMatrix.build(create_ratings_df(spark, make_hot_business_ratings(3)))
    actual = decode_pairs(
        approx_nearest_neighbors(matrix, USER), matrix.index, USER, "a", "b"
    ).collect()
    exact = {
        (a, rank): weight
        for a, rank, _, _, weight in brute_force_neighbors(make_hot_business_ratings(3))
    }
    assert {(row.a, row.rank): row.weight for row in actual} == pytest.approx(
        exact, abs=0.05
    )


@pytest.mark.parametrize("hot", [2, 6])
def test_intermediate_rows_scale_linearly_with_hot_key_raters(spark, monkeypatch, hot):
    max_row_counts = Counter()

    def materialize_spy(df):
        table = materialize(df)
        max_row_counts[step] = max(max_row_counts[step], table.count())
        return table

    for module in (crowds, neighbors):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    for num_users in (1000, 3000):
        rng = random.Random(hot)
        pairs = [
            (f"u{user}", f"hot{key}") for user in range(num_users) for key in range(hot)
        ]
        ratings = create_ratings_df(
            spark, [(*pair, float(rng.randint(1, 5))) for pair in pairs]
        )
        matrix = RatingMatrix.build(ratings)

        step = "focus", num_users
        focus = spark.range(0, num_users, 2).toDF("idx")
        materialize_spy(
            crowds.candidate_pair_weights(matrix, USER, NeighborRule(), focus=focus)
        )
        step = "among raters", num_users
        predict_from_top_raters(matrix, USER, ratings.where("business_id = 'hot0'"))

    for search in ("focus", "among raters"):
        assert max_row_counts[search, 3000] < min(
            4 * max_row_counts[search, 1000], 10 * 3000
        )
