import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from starcast.axes import USER
from starcast.operators.indexing import build_index, decode, encode
from starcast.operators.ordering import add_row_index, add_running_total, top_k
from starcast.operators.ratings import rated_set_pages, rated_sets
from tests.odd_tables import ODD_IDS, ODD_MATRIX
from tests.support import (
    assert_same_rows,
    create_df,
    random_triples,
    group_ratings_by_user,
    create_ratings_df,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_index_follows_byte_order_within_each_group(spark):
    ids = ODD_IDS + [f"id{i}" for i in range(300)]
    groups = {"long": ids, "short": ids[::7], "single": ids[:1]}
    rows = [(label, value) for label, values in groups.items() for value in values]
    random.Random(0).shuffle(rows)

    indexed_df = add_row_index(
        create_df(spark, rows, "axis string, id string"), ["id"], "idx", per="axis"
    )
    expected = [
        (label, value, idx)
        for label, values in groups.items()
        for idx, value in enumerate(sorted(values, key=str.encode))
    ]
    assert_same_rows(indexed_df.collect(), expected)


def test_running_totals_carry_across_partitions(spark):
    amounts = [i % 4 for i in range(500)]
    df = create_df(spark, list(enumerate(amounts))[::-1], "place long, amount long")
    totals_df, grand_total = add_running_total(df, ["place"], col("amount"), "so_far")
    assert grand_total == sum(amounts)
    assert [row.so_far for row in totals_df.orderBy("place").collect()] == list(
        accumulate(amounts)
    )


def test_row_index_and_running_total_handle_empty_input(spark):
    df = create_df(spark, [], "place long")
    assert add_row_index(df, ["place"], "idx").collect() == []
    totals_df, grand_total = add_running_total(df, ["place"], col("place"), "so_far")
    assert (totals_df.collect(), grand_total) == ([], 0)


@pytest.mark.parametrize("k", [3, 70])
def test_top_k_handles_skewed_group_sizes(spark, k):
    df = spark.range(1000, numPartitions=6).withColumn("is_hot", col("id") >= 2)
    expected = [(1000 - rank, True, rank) for rank in range(1, k + 1)]
    actual = top_k(df, ["is_hot"], [desc("id")], k)
    assert_same_rows(actual.collect(), [*expected, (1, False, 1), (0, False, 2)])


def test_top_k_rejects_k_that_would_shuffle_entire_groups(spark):
    with pytest.raises(ValueError):
        top_k(spark.range(3), ["id"], [col("id")], 1001)


def test_encode_decode_round_trip(spark):
    ratings = create_ratings_df(spark, ODD_MATRIX * 2)
    index = build_index(ratings)
    assert_same_rows(decode(encode(ratings, index), index).collect(), ratings.collect())


def test_paginated_rated_sets_are_complete_and_sorted(spark):
    triples = random_triples(5, users=10, businesses=200, size=500)
    ratings = create_ratings_df(spark, triples)
    expected = [
        (user, len(rated), sorted(rated))
        for user, rated in group_ratings_by_user(triples).items()
    ]
    assert_same_rows(rated_sets(ratings, USER, page_size=4).collect(), expected)
    assert (
        max(len(row.members) for row in rated_set_pages(ratings, USER, 4).collect())
        == 4
    )
