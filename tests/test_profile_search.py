"""Neighbor search within a tile is exact and needs far fewer comparisons than brute force."""

import numpy as np
import pytest

from starcast import NeighborRule
from starcast.operators import profile_search
from starcast.operators.cones import (
    ConeTree,
    correlations,
    to_unit_vectors,
    pair_ceilings,
)
from starcast.operators.profile_search import (
    ANY_KEY,
    NO_ID,
    ProfileSearch,
    find_first_perfect_matches,
)
from tests.support import brute_force_weights

RULES = [
    NeighborRule(),
    NeighborRule(direction="forward"),
    NeighborRule(k=2, min_overlap=3, full_trust_at=4),
]

ODD_STARS = [0.0, 1.0, 1.000001, 5.0, -1e300, 1e200, 1e-200, 3e-200]


def random_profiles(num_profiles, num_keys, density, stars=(1.0, 2.0, 3.0, 4.0, 5.0)):
    rng = np.random.default_rng(num_keys)
    profiles = rng.choice(stars, (num_profiles, num_keys))
    profiles[rng.random(profiles.shape) >= density] = np.nan
    return profiles[np.fmin.reduce(profiles, axis=1) < np.fmax.reduce(profiles, axis=1)]


def search(profiles, query_ids, rule):
    """Map query IDs to their top-k neighbors using a perfect-match scan, then a tree search."""
    ids = np.arange(len(profiles))

    def build_columns(row_ids, **constants):
        id_columns = dict.fromkeys(["member", "proxy", "lowest", "highest"], row_ids)
        constant_columns = {
            name: np.full(len(row_ids), value) for name, value in constants.items()
        }
        return (
            id_columns
            | constant_columns
            | {"profile": profiles[row_ids], "needs": np.full(len(row_ids), ANY_KEY)}
        )

    matches = find_first_perfect_matches(
        build_columns(query_ids, wanted=rule.k), build_columns(ids), rule
    ).to_pandas()
    neighbors = matches.groupby("a").b.agg(list).to_dict()
    if len(unmatched_ids := np.setdiff1d(query_ids, matches.a)):
        proxies = build_columns(
            unmatched_ids, depth=rule.k + 1, bar_tier=NO_ID, bar_id=NO_ID
        )
        candidates = (
            ProfileSearch(proxies, rule)
            .leads(build_columns(ids))
            .to_pandas()
            .query("proxy != lowest")
        )
        top_candidates = (
            candidates.sort_values(["tier", "lowest"]).groupby("proxy").head(rule.k)
        )
        neighbors |= top_candidates.groupby("proxy").lowest.agg(list).to_dict()
    return neighbors


def brute_force_search(profiles, query_ids, rule):
    n, weight = correlations(profiles[query_ids], profiles)
    shrunk_weights = (weight * np.minimum(n / (rule.full_trust_at or 1), 1)).round(9)
    neighbors = {}
    for query_id, overlaps, weights in zip(query_ids, n, shrunk_weights):
        ranked = np.argsort(-weights, kind="stable")
        is_candidate = (
            ranked > query_id if rule.direction == "forward" else ranked != query_id
        )
        eligible_ids = ranked[
            is_candidate
            & (weights[ranked] != 0)
            & (overlaps[ranked] >= rule.min_overlap)
        ]
        neighbors |= (
            {query_id: eligible_ids[: rule.k].tolist()} if len(eligible_ids) else {}
        )
    return neighbors


def test_correlations_match_exact_arithmetic_for_extreme_ratings():
    profiles = random_profiles(40, 5, 0.8, ODD_STARS)
    triples = [
        (*index, stars)
        for index, stars in np.ndenumerate(profiles)
        if not np.isnan(stars)
    ]
    n, weight = correlations(profiles, profiles)
    for pair, expected in brute_force_weights(triples).items():
        assert (n[pair], weight[pair]) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("stars", [[1.0, 2.0, 3.0, 4.0, 5.0], ODD_STARS])
@pytest.mark.parametrize("density", [0.7, 1.0])
def test_correlations_never_exceed_cone_upper_bound(stars, density):
    profiles = random_profiles(400, 6, density, stars)
    is_rated, (_, weight) = ~np.isnan(profiles), correlations(profiles, profiles)
    assert (
        weight
        <= pair_ceilings(
            is_rated.astype(float), to_unit_vectors(profiles, is_rated), profiles
        )[1]
    ).all()
    nodes = [ConeTree.grow(profiles, np.arange(len(profiles)))]
    for node in nodes:
        upper_bound = node.cone.ceiling(
            is_rated.astype(float), to_unit_vectors(profiles, is_rated)
        )
        assert (weight[:, node.rows].max(axis=1) <= upper_bound).all()
        nodes += node.children


@pytest.mark.parametrize("rule", RULES)
@pytest.mark.parametrize(
    ("keys", "density"), [(3, 0.9), (12, 1), (12, 0.7), (30, 0.4), (30, 0.9)]
)
def test_search_matches_brute_force(rule, keys, density):
    profiles = random_profiles(600, keys, density)
    query_ids = np.arange(0, len(profiles), 2)
    assert search(profiles, query_ids, rule) == brute_force_search(
        profiles, query_ids, rule
    )


@pytest.mark.parametrize(("keys", "density"), [(12, 1.0), (12, 0.5), (30, 0.3)])
def test_comparison_count_grows_subquadratically_with_profile_count(
    monkeypatch, keys, density
):
    comparisons_per_query = {}

    def correlations_spy(left, right):
        comparisons_per_query[size] += len(left) * len(right) / len(query_ids)
        return correlations(left, right)

    monkeypatch.setattr(profile_search, "correlations", correlations_spy)
    monkeypatch.delattr(profile_search, "pair_ceilings")
    for size in (1000, 4000):
        profiles, comparisons_per_query[size] = random_profiles(size, keys, density), 0
        query_ids = np.arange(0, len(profiles), size // 100)
        assert search(profiles, query_ids, RULES[0]) == brute_force_search(
            profiles, query_ids, RULES[0]
        )
    assert 4000 * comparisons_per_query[4000] < 8 * 1000 * comparisons_per_query[1000]
