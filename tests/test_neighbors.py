"""Test neighborhood-based prediction against a worked example and a brute-force reference."""

import random

import pytest

from starcast import ITEM, USER, NeighborModel, NeighborRule, RatingMatrix
from starcast.operators.quick_neighbors import approx_nearest_neighbors
from starcast.operators.similarity import decode_pairs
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
from tests.worked_example import EXPECTED_PREDICTIONS, TRIPLES, VARIANTS


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.build(create_ratings_df(spark, TRIPLES))


@pytest.mark.parametrize("variant", range(len(VARIANTS)))
def test_predictions_match_worked_example(spark, matrix, variant):
    model = NeighborModel.fit(matrix, *VARIANTS[variant])
    rows = model.predict(
        create_df(spark, list(EXPECTED_PREDICTIONS), PAIRS_SCHEMA)
    ).collect()
    expected = {pair: values[variant] for pair, values in EXPECTED_PREDICTIONS.items()}
    assert {row[:2]: row.prediction for row in rows} == pytest.approx(
        expected, abs=1e-6
    )


def test_loaded_model_reports_prediction_source_and_keeps_duplicates(
    spark, matrix, tmp_path
):
    rule = NeighborRule(k=3, direction="forward")
    NeighborModel.fit(matrix, USER, rule).save(str(tmp_path))
    model = NeighborModel.load(spark, str(tmp_path))
    assert (model.axis, model.rule) == (USER, rule)

    cases = [
        ("u1", "b4", "neighbors"),
        ("u1", "b4", "neighbors"),
        ("u7", "b1", "own_mean"),
        ("u9", "b1", "cold_user"),
        ("u1", "b9", "cold_item"),
        ("u9", "b9", "cold_both"),
    ]
    rows = model.predict(
        create_df(spark, cases, f"{PAIRS_SCHEMA}, expected string")
    ).collect()
    assert len(rows) == len(cases)
    assert all(row.source == row.expected for row in rows)


def test_item_based_matches_user_based_on_transposed_ratings(spark, many_partitions):
    triples = random_triples(1, users=25, businesses=20, size=300)
    request_triples = random_triples(2, users=28, businesses=23, size=150)

    def predict(axis, train, requests):
        model = NeighborModel.fit(
            RatingMatrix.build(create_ratings_df(spark, train)), axis
        )
        return (
            model.predict(create_ratings_df(spark, requests))
            .select("seq", "prediction")
            .collect()
        )

    assert_same_rows(
        predict(ITEM, triples, request_triples),
        predict(USER, transpose_triples(triples), transpose_triples(request_triples)),
    )


def test_empty_training_set_predicts_default_rating(spark):
    model = NeighborModel.fit(RatingMatrix.build(create_ratings_df(spark, [])), USER)
    rows = model.predict(create_df(spark, [("u", "b")], PAIRS_SCHEMA)).collect()
    assert_same_rows(rows, [("u", "b", 2.75, "cold_both")])


@pytest.mark.parametrize(
    "settings", [{"direction": "backward"}, {"full_trust_at": 0}, {"k": 0}]
)
def test_neighbor_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        NeighborRule(**settings)


def test_approx_neighbors_have_correct_and_near_optimal_weights(spark):
    triples = random_triples(4, users=300, businesses=25, size=1200)
    matrix = RatingMatrix.build(create_ratings_df(spark, triples))
    actual = decode_pairs(
        approx_nearest_neighbors(matrix, USER), matrix.index, USER, "a", "b"
    ).collect()

    exact = {
        (a, rank): (b, weight)
        for a, rank, b, _, weight in brute_force_neighbors(triples)
    }
    weights = brute_force_weights(triples)
    assert sorted((row.a, row.rank) for row in actual) == sorted(exact)
    assert len({(row.a, row.b) for row in actual}) == len(actual)
    for row in actual:
        assert (row.n, row.weight) == pytest.approx(weights[tuple(sorted(row[:2]))])
        assert row.weight >= exact[row.a, row.rank][1] - 0.05
    assert any(
        row.b != exact[row.a, row.rank][0] for row in actual
    ), "the shortcut was never taken"
