"""Hash long string ids into compact surrogate keys for joining and grouping ratings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StringType

from starcast.axes import ID_COLUMNS


def make_id_hasher(id_table: DataFrame) -> Callable[[str], Column]:
    """Return a function that maps an id column to surrogate keys that are unique per axis.

    The keys are 64-bit hashes. Collisions are checked against the materialized `id_table` only, so
    uniqueness is not guaranteed for other ids. If there is a collision, or the ids are already
    numeric, the function returns the ids unchanged.
    """
    if not isinstance(id_table.schema["id"].dataType, StringType):
        return col
    collisions = id_table.groupBy("axis", _hash("id")).count().where(col("count") > 1)
    return col if collisions.count() else _hash


def with_hashed_ids(
    ratings: DataFrame, id_table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace the ids in `ratings` and `id_table` with surrogate keys.

    `id_table` must be materialized and contain every id in `ratings`.
    """
    hash_id = make_id_hasher(id_table)
    hashed_ratings = ratings.withColumns(
        {column: hash_id(column) for column in ID_COLUMNS}
    )
    return hashed_ratings, id_table.withColumn("id", hash_id("id"))


def _hash(ids: str) -> Column:
    return xxhash64(ids)
