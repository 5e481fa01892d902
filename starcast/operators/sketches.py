"""Approximate frequency and distinct counts using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
)

from starcast.axes import ITEM, USER, explode_axes

# At most 2**14 registers per business, for a standard error of 0.8%.
RATER_SKETCH_BITS = 14

# Number of tasks that merge partial frequency sketches before the final merge.
MERGE_TASKS = 256


def find_hot_keys(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return `(axis, id, estimate, total)` for ids with roughly `min_share` or more of all ratings.

    Every id with at least that share is included, and none with less than half of it. Uses a single
    scan with a frequent-items sketch, and no shuffle by id.
    """
    # A sketch that tracks m items overcounts by less than 3.5 / m of the total.
    max_items_tracked = math.ceil(3.5 / (min_share / 4))
    max_results = math.ceil(2 / min_share)
    salted = explode_axes(ratings).withColumn(
        "lane", spark_partition_id() % MERGE_TASKS
    )
    partial_sketches = salted.groupBy("axis", "lane").agg(
        expr(f"approx_top_k_accumulate(id, {max_items_tracked})").alias("sketch"),
        count("*").alias("n"),
    )
    merged_sketches = partial_sketches.groupBy("axis").agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("total"),
    )
    frequent_items = inline(
        expr(f"approx_top_k_estimate(sketch, {max_results})")
    ).alias("id", "estimate")
    is_hot = col("estimate") >= col("total") * min_share * 0.75
    return merged_sketches.select("axis", frequent_items, "total").where(is_hot)


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """Return `(business_id, sketch)` with a HyperLogLog sketch of each business's raters."""
    sketch = hll_sketch_agg(USER.id, RATER_SKETCH_BITS)
    return ratings.groupBy(ITEM.id).agg(sketch.alias("sketch"))


def merge_rater_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches of each business. A rater present in several sketches is counted once."""
    return sketches.groupBy(ITEM.id).agg(hll_union_agg("sketch").alias("sketch"))


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Return `(business_id, raters)` with the estimated number of distinct raters."""
    return sketches.select(ITEM.id, hll_sketch_estimate("sketch").alias("raters"))
