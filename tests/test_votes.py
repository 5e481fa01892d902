"""Prefiltering prunes neighbors before the rating lookup without losing any votes."""

from starcast import USER, NeighborModel, NeighborRule, RatingMatrix
from starcast.models import neighbors
from tests.support import assert_same_rows, random_triples, create_ratings_df


def test_prefilter_returns_same_votes_with_fewer_lookups(spark, monkeypatch):
    train, requests = (
        create_ratings_df(spark, random_triples(seed, 150, 200, 2000))
        for seed in (1, 2)
    )
    matrix = RatingMatrix.build(train)
    edges = NeighborModel.fit(matrix, USER, NeighborRule(k=50)).neighbors
    pairs = neighbors.select_warm_pairs(requests, matrix)
    original_lookup = neighbors.lookup
    lookup_counts = []

    def lookup_spy(df, lookup_df, join_keys):
        if "b" in join_keys:
            lookup_counts.append(df.count())
        return original_lookup(df, lookup_df, join_keys)

    monkeypatch.setattr(neighbors, "lookup", lookup_spy)
    baseline = neighbors.collect_votes(pairs, edges, matrix, USER)
    prefiltered = neighbors.collect_votes(pairs, edges, matrix, USER, screen=True)
    assert_same_rows(prefiltered.select(baseline.columns).collect(), baseline.collect())
    assert lookup_counts[1] < lookup_counts[0] / 3
