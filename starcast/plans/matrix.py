"""Rating matrix queries: id indexing, means, deduplicated ratings, rated sets and profiling."""

from pyspark.sql import DataFrame, SparkSession

from starcast.axes import ITEM, USER, Axis
from starcast.operators.indexing import build_index, decode, encode
from starcast.operators.ordering import add_row_index
from starcast.operators.ratings import (
    MEMBERS_PER_PAGE,
    axis_means,
    latest_cells,
    matrix_profile,
    rated_set_pages,
    rated_sets,
)
from starcast.operators.sketches import find_hot_keys
from starcast.plans import inputs, sql
from starcast.sources.workspace import new_output_path, write_table


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training user a zero-based index, in byte order of the id."""
    return _build_axis_index(spark, data_dir, USER)


USER_INDEX_SQL = (
    f"{sql.TABLE_CTES} SELECT user_id, user_idx AS idx FROM {sql.index(USER)}"
)


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training business a zero-based index, in byte order of the id."""
    return _build_axis_index(spark, data_dir, ITEM)


ITEM_INDEX_SQL = (
    f"{sql.TABLE_CTES} SELECT business_id, item_idx AS idx FROM {sql.index(ITEM)}"
)


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ids in the ratings as indices, saving the index of both axes for decoding."""
    ratings = inputs.ratings(spark, data_dir)
    return encode(
        ratings, write_table(build_index(ratings), new_output_path(spark, "index"))
    )


ENCODE_RATINGS_SQL = f"""{sql.TABLE_CTES}
SELECT seq, user_idx, item_idx, stars
FROM train JOIN {sql.index(USER)} USING (user_id) JOIN {sql.index(ITEM)} USING (business_id)"""


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the requests with the training index, mapping unseen ids to -1."""
    return encode(
        inputs.requests(spark, data_dir), build_index(inputs.ratings(spark, data_dir))
    )


ENCODE_REQUESTS_SQL = f"""{sql.TABLE_CTES}
SELECT request_id, coalesce(user_idx, -1) AS user_idx, coalesce(item_idx, -1) AS item_idx
FROM asked LEFT JOIN {sql.index(USER)} USING (user_id)
LEFT JOIN {sql.index(ITEM)} USING (business_id)"""


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the requests and decode them back to ids. Unseen ids have no index and become null."""
    index = build_index(inputs.ratings(spark, data_dir))
    return decode(encode(inputs.requests(spark, data_dir), index), index)


DECODE_IDS_SQL = f"""{sql.TABLE_CTES}
SELECT request_id, if(user_mean IS NULL, NULL, user_id) AS user_id,
    if(item_mean IS NULL, NULL, business_id) AS business_id
FROM asked {sql.JOIN_MEANS}"""


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return axis_means(inputs.ratings(spark, data_dir), USER)


USER_MEANS_SQL = f"""{sql.TABLE_CTES}
SELECT user_id, count(*) AS n, avg(stars) AS mean FROM train GROUP BY ALL"""


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per business."""
    return axis_means(inputs.ratings(spark, data_dir), ITEM)


ITEM_MEANS_SQL = f"""{sql.TABLE_CTES}
SELECT business_id, count(*) AS n, avg(stars) AS mean FROM train GROUP BY ALL"""


def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and the rating count for each user-business pair."""
    return latest_cells(inputs.ratings(spark, data_dir))


RATING_CELLS_SQL = f"""{sql.TABLE_CTES}
SELECT user_id, business_id, max(seq) AS seq, arg_max(stars, seq) AS stars, count(*) AS n
FROM train GROUP BY ALL"""


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the businesses that each user rated, in ascending order."""
    sets = rated_sets(inputs.ratings(spark, data_dir), USER)
    return sets.withColumnRenamed("members", "businesses")


USER_ITEM_SETS_SQL = f"""{sql.TABLE_CTES}
SELECT user_id, count(*) AS n, list(business_id ORDER BY business_id) AS businesses
FROM cells GROUP BY ALL"""


def item_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the users who rated each business, in ascending order."""
    return rated_sets(inputs.ratings(spark, data_dir), ITEM).withColumnRenamed(
        "members", "users"
    )


ITEM_USER_SETS_SQL = f"""{sql.TABLE_CTES}
SELECT business_id, count(*) AS n, list(user_id ORDER BY user_id) AS users
FROM cells GROUP BY ALL"""


def item_user_set_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the raters of each business, to support sets too large for a single row."""
    pages = rated_set_pages(inputs.ratings(spark, data_dir), ITEM)
    return pages.withColumnRenamed("members", "users")


ITEM_USER_SET_PAGES_SQL = f"""{sql.TABLE_CTES}
SELECT business_id, (place - 1) // {MEMBERS_PER_PAGE} AS page,
    list(user_id ORDER BY user_id) AS users
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS place FROM cells)
GROUP BY ALL"""


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, density and skew of the matrix to help choose a predictor."""
    return matrix_profile(inputs.ratings(spark, data_dir))


RATING_MATRIX_PROFILE_SQL = f"""{sql.TABLE_CTES}
SELECT axis, count(*) AS ids, sum(degree)::BIGINT AS cells,
    sum(degree) / (SELECT count(DISTINCT user_id) * count(DISTINCT business_id) FROM train)
        AS density,
    count(*) FILTER (degree = 1) AS singletons, quantile_disc(degree, 0.5) AS median_degree,
    max(degree) AS max_degree, sum(degree * (degree - 1) // 2)::BIGINT AS co_ratings
FROM (SELECT axis, id, count(*) AS degree FROM {sql.unpivot_axes("cells")} GROUP BY ALL)
GROUP BY axis"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and businesses that each account for roughly 0.1% or more of all ratings."""
    return find_hot_keys(inputs.ratings(spark, data_dir))


def _build_axis_index(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    return add_row_index(
        inputs.ratings(spark, data_dir).select(axis.id).distinct(), [axis.id], "idx"
    )
