"""Ranks, row numbers and running totals that never put a whole group or table into one task."""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from starcast.functions.values import round_to_billionths
from starcast.operators.joins import lookup
from starcast.sources.workspace import materialize

# Up to this k, Spark by default limits each group to k rows per task before the shuffle.
MAX_TOP_K = 1000

# Above this k, the partial results of all tasks would overload a single task, so an intermediate
# top-k pass runs over this many salt buckets.
DIRECT_TOP_K = 50
TOP_K_SALT_BUCKETS = 256


def top_k(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Each task emits at most `k` rows per group, regardless of group size.
    """
    if not 1 <= k <= MAX_TOP_K:
        raise ValueError(f"k must be between 1 and {MAX_TOP_K}, not {k}.")

    def rank_and_limit(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("rank", rank).where(col("rank") <= k)

    if k > DIRECT_TOP_K:
        salted = rows.withColumn("_lane", spark_partition_id() % TOP_K_SALT_BUCKETS)
        rows = rank_and_limit(salted, *group_by, "_lane").drop("_lane", "rank")
    return rank_and_limit(rows, *group_by)


def ranking_order(score_col: str, tie_break_col: str) -> list[Column]:
    """Order neighbors and recommendations by highest score (to nine decimals), then lowest id."""
    return [round_to_billionths(col(score_col)).desc(), col(tie_break_col).asc()]


def add_row_index(
    rows: DataFrame, order_by: Sequence[str], output_col: str, per: str | None = None
) -> DataFrame:
    """Add a contiguous zero-based index `output_col`, ordered by the unique key `order_by`.

    The rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. `per` may name a low-cardinality string column, such as `axis`; each of
    its values is then indexed separately.
    """
    group_col = col(per) if per else lit("")
    partitioned = _range_partition(rows, [per, *order_by] if per else order_by)
    partition_stats = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.min("_stamp"), count("*"))
        .collect()
    )

    rows_before = Counter()
    offsets = defaultdict(dict)
    for group_value, partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[group_value][partition_id] = rows_before[group_value] - min_row_id
        rows_before[group_value] += row_count

    offset = lit(None).cast("long")
    for group_value, partition_offsets in offsets.items():
        offset = when(
            group_col == group_value, _lookup_by_partition(partition_offsets)
        ).otherwise(offset)
    return partitioned.select(*rows.columns, (col("_stamp") + offset).alias(output_col))


@dataclass(frozen=True)
class SortedValueGroups:
    """Values sorted within groups, for fetching the smallest n values of any group.

    `groups` has one row per group, with its `lowest` value, its `size`, and its `first` position in
    `values`. Fetching costs one row per value returned, regardless of group size.
    """

    groups: DataFrame
    values: DataFrame

    @classmethod
    def stock(cls, rows: DataFrame, group_by: Sequence[str], value_col: str) -> Self:
        """Sort and index `value_col`, which must be unique within each group."""
        indexed = add_row_index(
            rows.select(*group_by, value_col), [*group_by, value_col], "_place"
        )
        groups = indexed.groupBy(*group_by).agg(
            F.min(value_col).alias("lowest"),
            count("*").alias("size"),
            F.min("_place").alias("first"),
        )
        return cls(materialize(groups), indexed.select("_place", value_col))

    def take(self, requests: DataFrame, count_col: str) -> DataFrame:
        """Explode each request into one row for each of its group's `count_col` smallest values.

        Each request must have the `first` and `size` columns of its group.
        """
        last = col("first") + least("size", count_col) - 1
        positions = explode(sequence("first", last))
        exploded = requests.where(col(count_col) > 0).withColumn("_place", positions)
        return lookup(exploded, self.values, ["_place"]).drop("_place")


def add_running_total(
    rows: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add `output_col`, the inclusive cumulative sum of the integer column `amount`.

    `order_by` must be a unique key. Returns the rows and the grand total.
    """
    partitioned = _range_partition(rows, order_by)
    total = 0
    offsets = {}
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").agg(F.sum(amount)).collect()
    ):
        offsets[partition_id] = total
        total += subtotal

    window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _lookup_by_partition(offsets) + F.sum(amount).over(window)
    return partitioned.select(*rows.columns, running_total.alias(output_col)), total


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and add their partition id and a monotonically increasing row id.

    Range boundaries are sampled, so the result is materialized to keep these ids stable.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_stamp": monotonically_increasing_id(),
    }
    return materialize(rows.orderBy(*order_by).withColumns(position_cols))


def _lookup_by_partition(values: dict[int, int]) -> Column:
    """Look up a row's partition id in a literal array with one entry per shuffle partition."""
    dense = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return from_json(lit(json.dumps(dense)), "array<long>")[col("_range")]
