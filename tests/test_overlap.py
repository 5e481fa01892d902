"""The co-rating pair search matches a brute-force all-pairs comparison."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast import ITEM, USER, RatingMatrix
from starcast.operators import overlap
from starcast.operators.indexing import decode
from starcast.operators.similarity import decode_pairs, weights_from_moments
from tests.support import (
    assert_same_rows,
    brute_force_weights,
    get_final_plan,
    random_triples,
    group_ratings_by_user,
    create_ratings_df,
    measure_shuffle_bytes,
    transpose_triples,
)

TRIPLES = random_triples(7, users=60, businesses=30, size=420)


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.build(create_ratings_df(spark, TRIPLES))


@pytest.fixture(autouse=True)
def some_entities_are_very_active(monkeypatch):
    monkeypatch.setattr(overlap, "MAX_ORDINARY_KEYS", 8)


def collect_weights(matrix, axis, **options):
    pairs = weights_from_moments(overlap.pair_moments(matrix.cells, axis, **options))
    return decode_pairs(pairs, matrix.index, axis, "a", "b").collect()


def weights_to_rows(weights):
    return [(*pair, *stats) for pair, stats in weights.items()]


@pytest.mark.parametrize("tile_side", [3, 1000])
@pytest.mark.parametrize(
    ("axis", "triples"), [(USER, TRIPLES), (ITEM, transpose_triples(TRIPLES))]
)
def test_weights_match_brute_force(matrix, axis, triples, tile_side):
    assert_same_rows(
        collect_weights(matrix, axis, tile_side=tile_side),
        weights_to_rows(brute_force_weights(triples)),
    )


def test_focus_filter_returns_each_matching_pair_once(matrix):
    focus_ids = {"u0", "u3", "u17", "u40"}
    focus = matrix.index.where(col("id").isin(focus_ids)).select("idx")
    expected = [
        row
        for row in weights_to_rows(brute_force_weights(TRIPLES))
        if focus_ids & set(row[:2])
    ]
    assert_same_rows(collect_weights(matrix, USER, focus=focus, tile_side=3), expected)


def test_co_ratings_match_brute_force(matrix):
    df = overlap.co_ratings(matrix.cells, USER, tile_side=4)
    df = decode(decode_pairs(df, matrix.index, USER, "a", "b"), matrix.index)
    user_ratings = group_ratings_by_user(TRIPLES)
    expected = [
        (a, b, business, user_ratings[a][business], user_ratings[b][business])
        for a, b in brute_force_weights(TRIPLES)
        for business in user_ratings[a].keys() & user_ratings[b].keys()
    ]
    assert_same_rows(df.collect(), expected)


def test_users_sharing_only_a_hot_business_are_not_paired(spark):
    num_pairs = 2000
    triples = [
        (f"u{user}", business, float(user % 5))
        for user in range(2 * num_pairs)
        for business in (f"hot{user // 2 % 2}", f"corner{user // 2}")
    ]
    entries = overlap._cells_to_entries(
        RatingMatrix.build(create_ratings_df(spark, triples)).cells, USER
    )
    co_ratings, is_rescaled = overlap._build_co_ratings(entries, None, 1000)
    assert (co_ratings.count(), is_rescaled) == (num_pairs, False)


def test_rounding_error_does_not_produce_spurious_weights(spark):
    cases = {
        "uncorrelated": ([5, 1, 1, 1, 5], [5, 2, 4, 3, 1], 0.0),
        "uncorrelated-tenths": (
            [0.5, 0.1, 0.1, 0.1, 0.5],
            [0.5, 0.2, 0.4, 0.3, 0.1],
            0.0,
        ),
        "constant": ([3.3] * 7, [1, 2, 3, 4, 5, 1.1, 2.2], 0.0),
        "zeros": ([0, 0, 0], [1, 2, 3], 0.0),
        "two-rising": ([0.1, 0.7], [3.3, 3.4], 1.0),
        "two-crossing": ([0.1, 0.7], [3.4, 3.3], -1.0),
    }
    triples = [
        (f"{name}{suffix}", f"{name}-{i}", float(stars))
        for name, (x, y, _) in cases.items()
        for suffix, ratings in [("", x), ("+", y)]
        for i, stars in enumerate(ratings)
    ]
    rows = collect_weights(RatingMatrix.build(create_ratings_df(spark, triples)), USER)
    assert {row.a: row.weight for row in rows} == {
        name: case[2] for name, case in cases.items()
    }


@pytest.mark.parametrize("axis", [USER, ITEM])
def test_correlation_is_stable_for_small_differences_in_large_ratings(spark, axis):
    cases = {
        "close": [4.0, 4.000001],
        "large": [1e7 + 1, 1e7 + 2, 1e7 + 3],
        "huge": [1e39, 2e39],
    }
    triples = [
        (f"{name}{suffix}", f"{name}-{i}", value)
        for name, ratings in cases.items()
        for i, stars in enumerate(ratings)
        for suffix, value in [("", stars), ("+", i + 1.0)]
    ]
    matrix = RatingMatrix.build(
        create_ratings_df(
            spark, triples if axis == USER else transpose_triples(triples)
        )
    )
    actual = {row.a: row.weight for row in collect_weights(matrix, axis)}
    assert actual == pytest.approx(dict.fromkeys(cases, 1.0))


@pytest.mark.parametrize("axis", [USER, ITEM])
def test_correlation_is_stable_when_squared_ratings_overflow_or_underflow(spark, axis):
    scales = [1, 1, 1, 1e200, -3e307, 1e-200, 1e-300, 0, 1e120, 1e-121]
    triples = [
        (
            user,
            business,
            stars * scales[int(user[1:]) // 8 * int(business[1:]) // 3 % len(scales)],
        )
        for user, business, stars in TRIPLES
    ]
    for user, ratings in {"x": [1.0, 2.0, 1e200], "y": [1.0, 2.0, 5.0]}.items():
        triples += [(user, f"own{i}", stars) for i, stars in enumerate(ratings)]
    matrix = RatingMatrix.build(
        create_ratings_df(
            spark, triples if axis == USER else transpose_triples(triples)
        )
    )
    actual = collect_weights(matrix, axis)
    assert_same_rows(actual, weights_to_rows(brute_force_weights(triples)))
    assert max(actual) == ("x", "y", 3, pytest.approx(0.9707, abs=1e-4))


@pytest.mark.parametrize(
    "tile_side", [3, 60], ids=["all keys held back", "popular keys held back"]
)
def test_extreme_rating_weights_are_independent_of_deferred_keys(spark, tile_side):
    scales = [1, 1, 1, 1e200, -3e307, 1e-200, 1e-300, 0, 1e120, 1e-121]
    triples = [
        (
            user,
            business,
            stars * scales[int(user[1:]) // 8 * int(business[1:]) // 3 % len(scales)],
        )
        for user, business, stars in TRIPLES
    ]
    actual = collect_weights(
        RatingMatrix.build(create_ratings_df(spark, triples)), USER, tile_side=tile_side
    )
    assert_same_rows(actual, weights_to_rows(brute_force_weights(triples)))


def test_co_ratings_are_shuffled_once_into_bounded_partitions(matrix, monkeypatch):
    monkeypatch.setattr(overlap, "MEETINGS_PER_TASK", 100)
    co_ratings, _ = overlap._build_co_ratings(
        overlap._cells_to_entries(matrix.cells, USER), None, 1000
    )
    plan = get_final_plan(overlap.pair_moments(matrix.cells, USER, tile_side=1000))
    (exchange,) = [
        line for line in plan.splitlines() if "Exchange hashpartitioning(home#" in line
    ]
    assert f", {math.ceil(co_ratings.count() / 100)})" in exchange


def test_shuffle_bytes_per_co_rating_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_ORDINARY_KEYS", 1000)
    triples = random_triples(2, users=600, businesses=60, size=6000)
    cells = RatingMatrix.build(create_ratings_df(spark, triples)).cells
    co_ratings, _ = overlap._build_co_ratings(
        overlap._cells_to_entries(cells, USER), None, overlap.TILE_SIDE
    )
    total_weight_df = weights_from_moments(overlap.pair_moments(cells, USER)).agg(
        F.sum("weight")
    )
    assert measure_shuffle_bytes(total_weight_df) < 4 * co_ratings.count()


@pytest.mark.parametrize("popular_keys", [2, 1000])
def test_weights_are_exact_with_too_many_distinct_ratings_to_dictionary_encode(
    spark, monkeypatch, popular_keys
):
    monkeypatch.setattr(overlap, "MAX_POPULAR_KEYS", popular_keys)
    rng = random.Random(0)
    triples = [(user, business, rng.uniform(1, 5)) for user, business, _ in TRIPLES]
    actual = collect_weights(
        RatingMatrix.build(create_ratings_df(spark, triples)), USER, tile_side=20
    )
    assert_same_rows(actual, weights_to_rows(brute_force_weights(triples)))


def test_weights_are_exact_for_indices_beyond_int32(matrix):
    shifted = matrix.cells.withColumn(USER.idx, col(USER.idx) + 2**31 - 30)
    pairs = weights_from_moments(overlap.pair_moments(shifted, USER))
    pairs = pairs.withColumns({column: col(column) - 2**31 + 30 for column in "ab"})
    actual = decode_pairs(pairs, matrix.index, USER, "a", "b").collect()
    assert_same_rows(actual, weights_to_rows(brute_force_weights(TRIPLES)))


def test_shuffled_lists_pack_index_and_ratings_into_one_integer(matrix, capsys):
    overlap.pair_moments(matrix.cells, USER).explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\n(.*)", capsys.readouterr().out
    )
    (shuffled_columns,) = [
        columns
        for columns, partitioning in exchanges
        if "hashpartitioning(home#" in partitioning
    ]
    assert set(re.findall(r"(\w+)#", shuffled_columns)) == {
        "home",
        "b",
        "key",
        "y",
        "a",
        "anchor",
    }


@pytest.mark.parametrize(
    "beyond", [0, 1], ids=["the last that fits", "the first that does not"]
)
def test_weights_are_exact_at_index_packing_boundary(matrix, beyond):
    num_codes = len({stars for *_, stars in TRIPLES}) + 1
    offset = 2**31 // num_codes**2 - len(group_ratings_by_user(TRIPLES)) + beyond
    shifted = matrix.cells.withColumn(USER.idx, col(USER.idx) + offset)
    pairs = weights_from_moments(overlap.pair_moments(shifted, USER, tile_side=40))
    pairs = pairs.withColumns({column: col(column) - offset for column in "ab"})
    actual = decode_pairs(pairs, matrix.index, USER, "a", "b").collect()
    assert_same_rows(actual, weights_to_rows(brute_force_weights(TRIPLES)))


def test_entries_are_shuffled_by_key_once_when_no_key_needs_tiling(matrix, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_ORDINARY_KEYS", 1000)
    plan = get_final_plan(overlap.pair_moments(matrix.cells, USER))
    assert plan.count("Exchange hashpartitioning(key#") == 1
