"""Skew-tolerant joins, for data in which one key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.axes import AXES, select_axis


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later step
    relies on the join's partitioning. An aggregation on the same keys just before or after the join
    silently disables this. Also joining on a hash of the keys gives the join its own partitioning
    without changing the result. No broadcast is forced: Spark broadcasts a side only if it finds it
    to be small. `how` must be `inner` or one of the left join types.
    """
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != table.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"Key {key} must have the same type on both sides to hash alike."
            )
    # The hash is part of the join condition rather than a column, so it adds no shuffle data.
    right_keys = {key: f"_twin_{key}" for key in keys}
    conditions = [F.hash(*keys) == F.hash(*right_keys.values())]
    conditions += [col(key) == col(right_key) for key, right_key in right_keys.items()]
    non_key_cols = [f"`{name.replace('`', '``')}`" for name in rows.drop(*keys).columns]
    joined = rows.select(*keys, *non_key_cols).join(
        table.withColumnsRenamed(right_keys), conditions, how
    )
    return joined.drop(*right_keys.values())


def join_id_fields(
    rows: DataFrame,
    id_table: DataFrame,
    *fields: str,
    on: str = "id",
    how: str = "left",
) -> DataFrame:
    """Join `fields` of an id table onto each row, for both its user and its business.

    For example, `mean` is added as `user_mean` and `item_mean`, null where the id is not in the
    table. With `how="inner"`, unmatched rows are dropped.
    """
    for axis in AXES:
        rows = lookup(
            rows, select_axis(id_table, axis, on, *fields), [axis.column(on)], how
        )
    return rows


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, ahead of a compute-heavy step.

    AQE sizes tasks by their input, and would otherwise coalesce them into too few partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
