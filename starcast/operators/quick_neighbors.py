"""Approximate nearest neighbours that avoid scoring every overlapping pair.

Weights never exceed 1, so an id with `k` verified neighbours close to 1 needs no further search.
This holds for most ids in sparse data: two ids that share exactly two ratings, and rank them the
same way, correlate perfectly. A cheap first pass finds such pairs, and only the unresolved ids fall
back to the exact search. The tolerance therefore holds at *every* rank of every neighbour list.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    get,
    greatest,
    inline,
    least,
    sort_array,
    struct,
)

from starcast.axes import Axis
from starcast.functions.correlation import needs_rescaling, moment_aggregates
from starcast.operators.crowds import candidate_pair_weights
from starcast.operators.joins import lookup
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import top_k
from starcast.operators.similarity import (
    NeighborRule,
    nearest_neighbors,
    weights_from_moments,
)
from starcast.sources.workspace import materialize

# An id's pairwise preferences are derived from its ratings of this many most popular keys.
POPULAR_RATINGS_THRESHOLD = 8


def approx_nearest_neighbors(
    matrix: RatingMatrix, axis: Axis, k: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Return `(a, b, n, weight, rank)` with exact weights, each within `tolerance` of the optimum."""
    rule = NeighborRule(k=k)
    scored_pairs = _verify(_candidate_pairs(matrix, axis, k), matrix, axis)
    approx_neighbors = materialize(nearest_neighbors(scored_pairs, rule))
    resolved_ids = approx_neighbors.where(
        (col("rank") == k) & (col("weight") > 1 - tolerance)
    ).select("a")

    # An id with constant ratings correlates with no other id, so it can skip the search too.
    cells_by_id = matrix.cells.groupBy(col(axis.idx).alias("a"))
    non_constant_ids = cells_by_id.agg(
        (F.min("stars") < F.max("stars")).alias("varies")
    ).where("varies")
    unresolved_ids = non_constant_ids.join(resolved_ids, "a", "left_anti").select(
        col("a").alias("idx")
    )
    pairs = candidate_pair_weights(
        matrix, axis, rule, focus=materialize(unresolved_ids)
    )
    exact_neighbors = nearest_neighbors(pairs, rule)

    resolved_neighbors = approx_neighbors.join(resolved_ids, "a", "left_semi")
    return resolved_neighbors.unionByName(
        exact_neighbors.join(resolved_ids, "a", "left_anti")
    )


def _candidate_pairs(matrix: RatingMatrix, axis: Axis, k: int) -> DataFrame:
    """Return distinct pairs `(a, b)` that share a preference, where `a` has no more ratings than `b`.

    Each id with a given pairwise preference is matched to the `k + 1` such ids that have the fewest
    ratings, since those are the least likely to disagree on other ratings.
    """
    other_axis = axis.other
    popular = top_k(
        matrix.cells,
        [axis.idx],
        [desc(other_axis.n), asc(other_axis.idx)],
        POPULAR_RATINGS_THRESHOLD,
    )
    sorted_ratings = sort_array(collect_list(struct("stars", other_axis.idx)))
    ratings_by_id = materialize(
        popular.groupBy(axis.idx, axis.n).agg(sorted_ratings.alias("rated"))
    )

    comparisons = [
        struct(get("rated", i).alias("worse"), get("rated", j).alias("better"))
        for i, j in combinations(range(POPULAR_RATINGS_THRESHOLD), 2)
    ]
    join_keys = ["worse", "better"]
    preferences = (
        ratings_by_id.select(
            struct(axis.n, axis.idx).alias("holder"), inline(array(*comparisons))
        )
        .where(col("worse.stars") < col("better.stars"))
        .select("holder", *[col(key)[other_axis.idx].alias(key) for key in join_keys])
    )
    lowest_degree = top_k(preferences, join_keys, [asc("holder")], k + 1)
    pairs = lookup(
        preferences, lowest_degree.withColumnRenamed("holder", "partner"), join_keys
    )
    pair_columns = ("holder", "partner")
    ordered_pairs = pairs.select(
        least(*pair_columns)[axis.idx], greatest(*pair_columns)[axis.idx]
    ).toDF("a", "b")
    return ordered_pairs.where(col("a") != col("b")).distinct()


def _verify(pairs: DataFrame, matrix: RatingMatrix, axis: Axis) -> DataFrame:
    """Compute the exact weight of each pair by joining the ratings of `a` to those of `b`."""
    cells = matrix.cells.select(axis.idx, axis.other.idx, "stars")
    a_ratings = lookup(pairs, cells.toDF("a", "key", "x"), ["a"])
    co_ratings = lookup(a_ratings, cells.toDF("b", "key", "y"), ["b", "key"])
    should_rescale = not cells.where(needs_rescaling("stars")).isEmpty()
    return weights_from_moments(
        co_ratings.groupBy("a", "b").agg(*moment_aggregates("x", "y", should_rescale))
    )
