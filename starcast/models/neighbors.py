"""User-based and item-based collaborative filtering with Pearson similarity.

On the user axis, a prediction is the user's mean plus the weighted deviation of the neighbours
who rated the business. The item axis swaps the roles of users and businesses.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    when,
)

from starcast.axes import IDX_COLUMNS, ID_COLUMNS, Axis
from starcast.functions.correlation import weighted_deviation
from starcast.functions.values import round_to_billionths
from starcast.operators.crowds import HotKeyGroup, candidate_pair_weights
from starcast.operators.fallback import cold_source, mean_prediction
from starcast.operators.indexing import decode, decode_column
from starcast.operators.joins import join_id_fields, lookup
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import ranking_order, top_k
from starcast.operators.similarity import (
    DEFAULT_RULE,
    FORWARD,
    NeighborRule,
    directed_edges,
    nearest_neighbors,
    pair_weights,
)
from starcast.operators.tiling import tiled_join
from starcast.sources.files import publish_json, read_json
from starcast.sources.workspace import Scratch, materialize

# Size, in 64-bit words, of the Bloom filter over each id's raters.
SCREEN_WORDS = 8

# Requests with at most this many edges and this many raters use an array membership check.
SHORT_LIST = 1000


@dataclass(frozen=True)
class NeighborModel:
    """The `k` nearest neighbours of every id, precomputed independently of any request.

    `neighbors` has the columns `(a, b, n, weight, rank)`, where `a` and `b` are `matrix` indices.
    """

    matrix: RatingMatrix
    axis: Axis
    rule: NeighborRule
    neighbors: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, axis: Axis, rule: NeighborRule = DEFAULT_RULE
    ) -> NeighborModel:
        """Compute and materialize the nearest neighbours of every id on `axis`."""
        with Scratch() as scratch:
            neighbors = nearest_neighbors(
                candidate_pair_weights(matrix, axis, rule), rule
            )
            return cls(matrix, axis, rule, scratch.result(materialize(neighbors)))

    def votes(self, pairs: DataFrame) -> DataFrame:
        """For distinct indexed pairs, return one row per neighbour that rated the target."""
        return collect_votes(pairs, self.neighbors, self.matrix, self.axis)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add `source` and an unclipped, unrounded `prediction` to validated requests.

        `source` is `neighbors`, `own_mean` if no neighbour contributes, or a cold-start label that
        identifies the unseen id. Pairs present in the training data are predicted like any other.
        """
        votes = self.votes(select_warm_pairs(requests, self.matrix))
        return _predict_from_votes(requests, votes, self.matrix, self.axis)

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return each distinct pair's contributing neighbours with their weight, stars and mean."""
        votes = self.votes(select_warm_pairs(requests, self.matrix))
        contributions = votes.select(
            *IDX_COLUMNS, "b", "weight", "neighbor_stars", "neighbor_mean"
        )
        index = self.matrix.index
        return decode_column(
            decode(contributions, index), index, self.axis, "b", "neighbor_id"
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. Settings are written last as a completion marker."""
        self.matrix.save(path)
        self.neighbors.write.parquet(f"{path}/neighbors")
        settings = {"axis": asdict(self.axis), "rule": asdict(self.rule)}
        publish_json(self.neighbors.sparkSession, f"{path}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborModel:
        """Load a model written by `save`."""
        settings = read_json(spark, f"{path}/settings.json")
        return cls(
            RatingMatrix.load(spark, path),
            Axis(**settings["axis"]),
            NeighborRule(**settings["rule"]),
            spark.read.parquet(f"{path}/neighbors"),
        )


def predict_from_top_raters(
    matrix: RatingMatrix,
    axis: Axis,
    requests: DataFrame,
    rule: NeighborRule = DEFAULT_RULE,
) -> DataFrame:
    """Like `NeighborModel.predict`, but select neighbours per request from the target's raters."""
    candidates = _collect_rater_votes(
        materialize(select_warm_pairs(requests, matrix, "n")), matrix, axis, rule
    )
    votes = top_k(candidates, IDX_COLUMNS, ranking_order("weight", "b"), rule.k)
    return _predict_from_votes(requests, votes, matrix, axis)


def _collect_rater_votes(
    pairs: DataFrame, matrix: RatingMatrix, axis: Axis, rule: NeighborRule
) -> DataFrame:
    """For each indexed pair, return a superset of the top `k` votes by weight across all raters."""
    requested = pairs.select(col(axis.idx).alias("idx")).distinct()
    hot_group = HotKeyGroup.find(matrix, axis, requested)
    weights = (
        hot_group.acquaintances if hot_group else pair_weights(matrix, axis, requested)
    )
    edges = materialize(directed_edges(weights, rule).drop("n"))
    votes = _collect_top_edge_votes(pairs, edges, matrix, axis, rule.k)
    if hot_group:
        votes = votes.unionByName(
            _collect_hot_key_votes(pairs, hot_group, matrix, axis, rule)
        )
    return votes


def _collect_top_edge_votes(
    pairs: DataFrame, edges: DataFrame, matrix: RatingMatrix, axis: Axis, k: int
) -> DataFrame:
    """Return a superset of each pair's top `k` `collect_votes` rows, allowing for high-degree ids.

    A request's candidates are the intersection of its user's edges and its business's raters (or
    the reverse on the item axis). If both lists are short, the edges are filtered against an array
    of raters and only the top `k` matches are kept. Otherwise the join expands the shorter list and
    probes the longer one, so a hot business's raters are not expanded for every request for it.
    """
    target_col = axis.other.idx
    ratings = neighbor_ratings(matrix, axis)
    edges = edges.withColumnRenamed("a", axis.idx)
    degrees = edges.groupBy(axis.idx).agg(count("*").alias("edges"))
    pairs = materialize(lookup(pairs, degrees, [axis.idx]))
    is_short = greatest("edges", axis.other.n) <= SHORT_LIST
    has_fewer_edges = col("edges") <= col(axis.other.n)
    short_pairs, edge_first_pairs, rater_first_pairs = (
        pairs.where(condition).select(*IDX_COLUMNS)
        for condition in (
            is_short,
            ~is_short & has_fewer_edges,
            ~is_short & ~has_fewer_edges,
        )
    )

    rater_lists = matrix.cells.where(col(axis.other.n) <= SHORT_LIST).groupBy(
        target_col
    )
    rater_lists = rater_lists.agg(sort_array(collect_list(axis.idx)).alias("raters"))
    matches = lookup(lookup(short_pairs, rater_lists, [target_col]), edges, [axis.idx])
    matches = matches.where(array_contains("raters", col("b"))).drop("raters")
    top_matches = top_k(matches, IDX_COLUMNS, ranking_order("weight", "b"), k).drop(
        "rank"
    )
    candidates = top_matches.unionByName(lookup(edge_first_pairs, edges, [axis.idx]))

    probed_edges = lookup(
        rater_first_pairs.select(axis.idx).distinct(), edges, [axis.idx]
    )
    rater_first_votes = lookup(
        lookup(rater_first_pairs, ratings, [target_col]), probed_edges, [axis.idx, "b"]
    )
    return lookup(candidates, ratings, ["b", target_col]).unionByName(rater_first_votes)


def _collect_hot_key_votes(
    pairs: DataFrame,
    hot_group: HotKeyGroup,
    matrix: RatingMatrix,
    axis: Axis,
    rule: NeighborRule,
) -> DataFrame:
    """Collect votes within a hot-key group: all raters of regular targets, top raters of hot ones."""
    target_col = axis.other.idx
    ratings = neighbor_ratings(matrix, axis)
    hot_keys = lit(list(hot_group.hot)).cast("array<long>")
    members = hot_group.members.select("member")
    member_requests = lookup(
        pairs.select(axis.idx, target_col).toDF("a", target_col),
        members.toDF("a"),
        ["a"],
    )
    is_hot = array_contains(hot_keys, col(target_col))

    raters = lookup(
        ratings.where(~is_hot).select("b", target_col), members.toDF("b"), ["b"]
    )
    candidates = tiled_join(
        member_requests.where(~is_hot), raters, [target_col], ("a", "b")
    )
    regular_edges = hot_group.weigh_strangers(candidates.select("a", "b", target_col))

    hot_key_index = (array_position(hot_keys, col(target_col)) - 1).cast("int")
    hot_requests = (
        member_requests.where(is_hot).select("a", hot_key_index).toDF("member", "needs")
    )
    hot_edges = hot_group.leading_strangers(hot_requests, rule).withColumn(
        target_col, hot_keys[col("needs")]
    )

    combined = regular_edges.unionByName(hot_edges.drop("needs"))
    edges = materialize(
        combined.select("a", "b", target_col, rule.weight().alias("weight"))
    )
    direction_filter = col("a") < col("b") if rule.direction == FORWARD else lit(True)
    edges = edges.where(direction_filter & (round_to_billionths(col("weight")) != 0))
    return lookup(edges.withColumnRenamed("a", axis.idx), ratings, ["b", target_col])


def select_warm_pairs(
    requests: DataFrame, matrix: RatingMatrix, *fields: str
) -> DataFrame:
    """Return the distinct requested pairs with both ids known, as indices plus any index `fields`."""
    pairs = requests.select(*ID_COLUMNS).distinct()
    return join_id_fields(pairs, matrix.index, "idx", *fields, how="inner").drop(
        *ID_COLUMNS
    )


def neighbor_ratings(matrix: RatingMatrix, axis: Axis) -> DataFrame:
    """Return each rating and its neighbour's mean, keyed by neighbour `b` and the target index."""
    return matrix.cells.select(
        col(axis.idx).alias("b"),
        axis.other.idx,
        col("stars").alias("neighbor_stars"),
        col(axis.mean).alias("neighbor_mean"),
    )


def collect_votes(
    pairs: DataFrame,
    edges: DataFrame,
    matrix: RatingMatrix,
    axis: Axis,
    screen: bool = False,
) -> DataFrame:
    """Join each indexed pair to its edges and keep the neighbours that rated the target.

    With `screen`, each pair carries a small Bloom filter of the target's raters, which drops most
    other neighbours before the shuffle. The result is the same. Use it for long neighbour lists.
    """
    target_col = axis.other.idx
    ratings = neighbor_ratings(matrix, axis)
    edges = edges.withColumnRenamed("a", axis.idx)
    if not screen:
        return lookup(lookup(pairs, edges, [axis.idx]), ratings, ["b", target_col])

    word_index, bit_mask = _bloom_filter_position("b")
    words = [
        bit_or(when(word_index == i, bit_mask).otherwise(0))
        for i in range(SCREEN_WORDS)
    ]
    bloom_filters = ratings.groupBy(target_col).agg(array(*words).alias("_screen"))
    candidates = lookup(lookup(pairs, bloom_filters, [target_col]), edges, [axis.idx])
    prefiltered = candidates.where(
        col("_screen")[word_index].bitwiseAND(bit_mask) != 0
    ).drop("_screen")
    return lookup(prefiltered, ratings, ["b", target_col])


def _bloom_filter_position(idx_col: str) -> tuple[Column, Column]:
    """Hash `idx_col` to a Bloom filter word index and a single-bit mask within that word."""
    position = pmod(F.hash(idx_col), lit(64 * SCREEN_WORDS))
    return shiftright(position, 6), call_function(
        "shiftleft", lit(1).cast("long"), position % 64
    )


def aggregate_deviations(votes: DataFrame) -> DataFrame:
    """Compute the weighted `deviation` of each indexed pair that has votes."""
    return votes.groupBy(*IDX_COLUMNS).agg(weighted_deviation().alias("deviation"))


def _predict_from_votes(
    requests: DataFrame, votes: DataFrame, matrix: RatingMatrix, axis: Axis
) -> DataFrame:
    indexed_requests = join_id_fields(requests, matrix.index, "idx", "mean")
    warm_source = when(isnotnull("deviation"), "neighbors").otherwise("own_mean")
    return lookup(
        indexed_requests, aggregate_deviations(votes), IDX_COLUMNS, "left"
    ).select(
        *requests.columns,
        (mean_prediction(axis) + coalesce("deviation", lit(0.0))).alias("prediction"),
        coalesce(cold_source(), warm_source).alias("source"),
    )
