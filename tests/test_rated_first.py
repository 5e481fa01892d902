"""Per-request neighbor selection gives the same result whichever candidate list is scanned."""

import pytest

from starcast import USER, RatingMatrix
from starcast.axes import IDX_COLUMNS
from starcast.models import neighbors
from starcast.operators.ordering import ranking_order, top_k
from starcast.operators.similarity import directed_edges, pair_weights
from starcast.sources.workspace import materialize
from tests.support import assert_same_rows, random_triples, create_ratings_df

COLUMNS = [*IDX_COLUMNS, "b", "weight", "neighbor_stars", "neighbor_mean"]


@pytest.fixture(scope="module")
def asked(spark):
    ratings = create_ratings_df(
        spark, random_triples(7, users=60, businesses=30, size=420)
    )
    matrix = RatingMatrix.build(ratings)
    edges = materialize(directed_edges(pair_weights(matrix, USER)).drop("n"))
    return (
        materialize(neighbors.select_warm_pairs(ratings, matrix, "n")),
        edges,
        matrix,
        USER,
    )


def best(votes):
    return (
        top_k(votes, IDX_COLUMNS, ranking_order("weight", "b"), 2)
        .select(*COLUMNS)
        .collect()
    )


def test_short_lists_look_up_only_top_k_votes(asked):
    votes = neighbors._collect_top_edge_votes(*asked, k=2).select(*COLUMNS)
    assert_same_rows(votes.collect(), best(neighbors.collect_votes(*asked)))


def test_long_lists_return_same_top_k_votes(asked, monkeypatch):
    monkeypatch.setattr(neighbors, "SHORT_LIST", 15)
    votes = neighbors._collect_top_edge_votes(*asked, k=2)
    assert_same_rows(best(votes), best(neighbors.collect_votes(*asked)))
