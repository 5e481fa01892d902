"""User and business similarity queries: co-ratings, Pearson correlation and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.axes import ITEM, USER, Axis, prepend_axis_column, select_axis
from starcast.models.neighbors import NeighborModel
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import co_ratings
from starcast.operators.pair_blocks import join_id_fields_in_blocks
from starcast.operators.quick_neighbors import approx_nearest_neighbors
from starcast.operators.similarity import (
    ONE_WAY_RULE,
    decode_pairs,
    directed_edges,
    pair_weights,
)
from starcast.plans import inputs, sql

# Maximum number of most recent raters per business in `capped_user_pearson`.
MAX_RECENT_RATERS = 100


def _co_ratings_sql(axis: Axis) -> str:
    return f"""{sql.TABLE_CTES}
SELECT a AS {axis.noun}_a, b AS {axis.noun}_b, {axis.other.id}, x AS stars_a, y AS stars_b
FROM {sql.co_ratings(axis)} QUALIFY count(*) OVER (PARTITION BY a, b) >= 2"""


def _top_neighbors_sql(axis: Axis) -> str:
    return f"""{sql.TABLE_CTES}
SELECT a AS {axis.id}, rank, b AS neighbor_id, n, weight FROM {sql.neighbors(axis)}"""


def user_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ratings of each shared business, for user pairs that share at least two."""
    return _co_ratings(inputs.matrix(spark, data_dir), USER)


USER_CO_RATINGS_SQL = _co_ratings_sql(USER)


def item_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ratings from each shared rater, for business pairs that share at least two."""
    return _co_ratings(inputs.matrix(spark, data_dir), ITEM)


ITEM_CO_RATINGS_SQL = _co_ratings_sql(ITEM)


def co_rated_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlap and rated-set sizes for pairs with at least two co-ratings, on both axes."""

    def compute_overlap(matrix: RatingMatrix, axis: Axis) -> DataFrame:
        sizes = matrix.cells.groupBy(axis.idx).count()
        sizes = sizes.join(select_axis(matrix.index, axis, "idx", "id"), axis.idx)
        sizes = prepend_axis_column(sizes.toDF("idx", "size", "id"), axis)
        pairs = pair_weights(matrix, axis, with_via=True).drop("weight")
        pairs = join_id_fields_in_blocks(
            pairs, sizes, {"a": axis, "b": axis}, "id", "size"
        )
        return pairs.select("id_a", "id_b", "n", "size_a", "size_b")

    return inputs.run_on_both_axes(spark, data_dir, compute_overlap)


CO_RATED_OVERLAP_SQL = f"""{sql.TABLE_CTES},
sizes AS (SELECT axis, id, count(*) AS size FROM {sql.unpivot_axes("cells")} GROUP BY ALL)
SELECT p.axis, a AS id_a, b AS id_b, n, l.size AS size_a, r.size AS size_b
FROM {sql.union_per_axis(sql.weights)} p
JOIN sizes l ON (l.axis, l.id) = (p.axis, a) JOIN sizes r ON (r.axis, r.id) = (p.axis, b)"""


def user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each user pair with at least two businesses in common."""
    return _pearson(inputs.matrix(spark, data_dir), USER)


USER_PEARSON_SQL = f"""{sql.TABLE_CTES}
SELECT a AS user_a, b AS user_b, n, weight FROM {sql.weights(USER)}"""


def item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each business pair with at least two raters in common."""
    return _pearson(inputs.matrix(spark, data_dir), ITEM)


ITEM_PEARSON_SQL = f"""{sql.TABLE_CTES}
SELECT a AS business_a, b AS business_b, n, weight FROM {sql.weights(ITEM)}"""


def capped_user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user similarity from each business's latest raters to bound the cost per business."""
    return _pearson(
        inputs.matrix(spark, data_dir).latest_per(ITEM, MAX_RECENT_RATERS), USER
    )


CAPPED_USER_PEARSON_SQL = f"""{sql.TABLE_CTES},
latest AS (
    SELECT * FROM cells
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) <= {MAX_RECENT_RATERS})
SELECT a AS user_a, b AS user_b, n, weight FROM {sql.pearson(USER, "latest")}"""


def nonzero_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair with a non-zero weight, on both axes. Negative weights are kept."""

    def select_nonzero_pairs(matrix: RatingMatrix, axis: Axis) -> DataFrame:
        pairs = directed_edges(_decoded_pair_weights(matrix, axis), ONE_WAY_RULE)
        return pairs.withColumnsRenamed({"a": "id_a", "b": "id_b"})

    return inputs.run_on_both_axes(spark, data_dir, select_nonzero_pairs)


NONZERO_SIMILARITIES_SQL = f"""{sql.TABLE_CTES}
SELECT axis, a AS id_a, b AS id_b, n, weight FROM {sql.union_per_axis(sql.weights)} WHERE weight <> 0"""


def neighbor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed similarity graphs of both axes. `is_forward` marks the one-way graph."""

    def build_edges(matrix: RatingMatrix, axis: Axis) -> DataFrame:
        edges = directed_edges(_decoded_pair_weights(matrix, axis))
        edges = edges.withColumn("is_forward", col("a") < col("b"))
        return edges.withColumnsRenamed({"a": "id", "b": "neighbor_id"})

    return inputs.run_on_both_axes(spark, data_dir, build_edges)


NEIGHBOR_EDGES_SQL = f"""{sql.TABLE_CTES}
SELECT axis, a AS id, b AS neighbor_id, n, weight, a < b AS is_forward
FROM {sql.union_per_axis(lambda axis: sql.edges(sql.weights(axis)))}"""


def user_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar users for each user."""
    matrix = inputs.matrix(spark, data_dir)
    return _decode_neighbors(NeighborModel.fit(matrix, USER).neighbors, matrix, USER)


USER_TOP_NEIGHBORS_SQL = _top_neighbors_sql(USER)


def item_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar businesses for each business."""
    matrix = inputs.matrix(spark, data_dir)
    return _decode_neighbors(NeighborModel.fit(matrix, ITEM).neighbors, matrix, ITEM)


ITEM_TOP_NEIGHBORS_SQL = _top_neighbors_sql(ITEM)


def approx_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per user, scoring only a fraction of the pairs.

    Each neighbour's similarity is within 0.05 of the optimum.
    """
    matrix = inputs.matrix(spark, data_dir)
    return _decode_neighbors(approx_nearest_neighbors(matrix, USER), matrix, USER)


def _co_ratings(matrix: RatingMatrix, axis: Axis) -> DataFrame:
    encoded = co_ratings(matrix.cells, axis).withColumnRenamed(axis.other.idx, "via")
    decoded = join_id_fields_in_blocks(
        encoded, matrix.index, {"a": axis, "b": axis, "via": axis.other}, "id"
    )
    return decoded.toDF(
        f"{axis.noun}_a", f"{axis.noun}_b", axis.other.id, "stars_a", "stars_b"
    )


def _pearson(matrix: RatingMatrix, axis: Axis) -> DataFrame:
    return _decoded_pair_weights(matrix, axis).toDF(
        f"{axis.noun}_a", f"{axis.noun}_b", "n", "weight"
    )


def _decoded_pair_weights(matrix: RatingMatrix, axis: Axis) -> DataFrame:
    """Return `pair_weights` with the indices decoded to ids."""
    pairs = pair_weights(matrix, axis, with_via=True)
    decoded = join_id_fields_in_blocks(
        pairs, matrix.index, {"a": axis, "b": axis}, "id"
    )
    return decoded.withColumnsRenamed({"id_a": "a", "id_b": "b"})


def _decode_neighbors(
    neighbors: DataFrame, matrix: RatingMatrix, axis: Axis
) -> DataFrame:
    pairs = neighbors.select("a", "rank", "b", "n", "weight")
    return decode_pairs(pairs, matrix.index, axis, axis.id, "neighbor_id")
