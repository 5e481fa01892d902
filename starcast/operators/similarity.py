"""Compute pairwise Pearson weights, directed edges and each id's nearest neighbours."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct, when

from starcast.axes import Axis
from starcast.functions.correlation import correlation_to_weight, pearson
from starcast.functions.values import round_to_billionths
from starcast.operators.indexing import decode_column
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import MAX_TOP_K, ranking_order, top_k
from starcast.operators.overlap import MIN_OVERLAP, pair_moments

SYMMETRIC = "symmetric"
FORWARD = "forward"
DIRECTIONS = (FORWARD, SYMMETRIC)


@dataclass(frozen=True)
class NeighborRule:
    """Criteria for selecting neighbours.

    Attributes:
        k: The number of neighbours. They are ranked by signed weight, so negative weights fill
            any remaining slots.
        direction: With `symmetric`, any other id qualifies. With `forward`, only greater ids do.
        min_overlap: The minimum number of ratings that two ids must share.
        full_trust_at: If set, the weight of a pair with fewer shared ratings than this is scaled
            down proportionally (significance weighting; Herlocker et al., 1999).
    """

    k: int = 5
    direction: str = SYMMETRIC
    min_overlap: int = MIN_OVERLAP
    full_trust_at: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.k <= MAX_TOP_K:
            raise ValueError(f"k must be between 1 and {MAX_TOP_K}, not {self.k}.")
        if self.direction not in DIRECTIONS:
            raise ValueError(
                f"direction must be one of {DIRECTIONS}, not {self.direction!r}."
            )
        if self.full_trust_at is not None and self.full_trust_at < 1:
            raise ValueError(
                f"full_trust_at must be positive, not {self.full_trust_at}."
            )

    def weight(self) -> Column:
        """Return `weight` after any significance weighting, or null if `n` is below `min_overlap`."""
        weight = col("weight")
        if self.full_trust_at is not None:
            weight = weight * least("n", lit(self.full_trust_at)) / self.full_trust_at
        return when(col("n") >= self.min_overlap, weight)


DEFAULT_RULE = NeighborRule()
ONE_WAY_RULE = NeighborRule(direction=FORWARD)


def pair_weights(
    matrix: RatingMatrix,
    axis: Axis,
    focus: DataFrame | None = None,
    with_via: bool = False,
) -> DataFrame:
    """Return `(a, b, n, weight)`, `a < b`, using Pearson correlation over `n >= 2` shared ratings.

    Each side is centred on its mean over the shared ratings only. See `pair_moments` for `focus`
    and for the column that `with_via` adds.
    """
    moments = pair_moments(matrix.cells, axis, focus)
    if not with_via:
        return weights_from_moments(moments)
    pair_columns = {"a": least("a", "b"), "b": greatest("a", "b")}
    return weights_from_moments(moments.withColumns(pair_columns), *pair_columns, "via")


def weights_from_moments(moments: DataFrame, *columns: str) -> DataFrame:
    """Convert per-pair `moments` to `(a, b, n, weight)` with `a < b`.

    If `columns` are given, they are selected unchanged in place of `a` and `b`.
    """
    key_columns = columns or (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    weight = correlation_to_weight(col("correlation"), col("n")).alias("weight")
    return moments.withColumn("correlation", pearson()).select(
        *key_columns, "n", weight
    )


def directed_edges(pairs: DataFrame, rule: NeighborRule = DEFAULT_RULE) -> DataFrame:
    """Return `(a, b, n, weight)` for every eligible neighbour `b` of `a`.

    Zero-weight pairs are dropped. Negative weights are kept.
    """
    weight = rule.weight().alias("weight")
    endpoints = [("a", "b")] if rule.direction == FORWARD else [("a", "b"), ("b", "a")]
    edges = [
        struct(col(src).alias("a"), col(dst).alias("b"), "n", weight)
        for src, dst in endpoints
    ]
    # Filter on the generator's output to stop Spark from pushing the predicate below the correlation,
    # which would evaluate the whole expression several times.
    return pairs.select(inline(array(*edges))).where(
        round_to_billionths(col("weight")) != 0
    )


def nearest_neighbors(pairs: DataFrame, rule: NeighborRule = DEFAULT_RULE) -> DataFrame:
    """Return `(a, b, n, weight, rank)` for the top `k` neighbours `b` of each `a`."""
    return top_k(
        directed_edges(pairs, rule), ["a"], ranking_order("weight", "b"), rule.k
    )


def decode_pairs(
    pairs: DataFrame, index: DataFrame, axis: Axis, a_alias: str, b_alias: str
) -> DataFrame:
    """Decode the indices in columns `a` and `b` to their original ids, under the given aliases."""
    return decode_column(
        decode_column(pairs, index, axis, "a", a_alias), index, axis, "b", b_alias
    )
