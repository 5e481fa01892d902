"""Aggregations over valid ratings: means, matrix cells, rated sets and matrix statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    floor,
    inline,
    max_by,
    product,
    size,
    sort_array,
    struct,
)

from starcast.axes import ID_KEY, ID_COLUMNS, Axis, explode_axes
from starcast.operators.joins import lookup
from starcast.operators.ordering import add_row_index

MEMBERS_PER_PAGE = 1000


def id_means(ratings: DataFrame) -> DataFrame:
    """Return `(axis, id, n, mean)` for each id, including repeat ratings of the same pair."""
    ratings_by_id = explode_axes(ratings).groupBy(*ID_KEY)
    return ratings_by_id.agg(count("*").alias("n"), avg("stars").alias("mean"))


def overall_mean(means: DataFrame) -> float | None:
    """Return the global mean rating from a table of per-id means, or None if it is empty."""
    return means.agg(F.sum(col("n") * col("mean")) / F.sum("n")).first()[0]


def axis_means(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Return the rating count `n` and `mean` for each id of one axis."""
    return ratings.groupBy(axis.id).agg(
        count("*").alias("n"), avg("stars").alias("mean")
    )


def latest_cells(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest `seq` and `stars` per user and business, with the rating count `n`.

    `seq` must be unique, except among exact duplicate rows.
    """
    return ratings.groupBy(*ID_COLUMNS).agg(
        F.max("seq").alias("seq"),
        max_by("stars", "seq").alias("stars"),
        count("*").alias("n"),
    )


def rated_set_pages(
    ratings: DataFrame, axis: Axis, page_size: int = MEMBERS_PER_PAGE
) -> DataFrame:
    """Split each id's sorted, distinct counterparts into pages of at most `page_size` members.

    Returns the id, a zero-based `page` and `members`. No task buffers more than one page of an id.
    """
    member_column = axis.other.id
    pairs = ratings.select(axis.id, member_column).distinct()
    indexed = add_row_index(pairs, pairs.columns, "place")
    start_offsets = indexed.groupBy(axis.id).agg(F.min("place").alias("start"))
    page = floor((col("place") - col("start")) / page_size).alias("page")
    pages = lookup(indexed, start_offsets, [axis.id]).groupBy(axis.id, page)
    return pages.agg(sort_array(collect_list(member_column)).alias("members"))


def rated_sets(
    ratings: DataFrame, axis: Axis, page_size: int = MEMBERS_PER_PAGE
) -> DataFrame:
    """Collect each id's distinct counterparts into one sorted array, `members`, of length `n`.

    Deduplication and sorting are distributed, and the final step only concatenates sorted pages.
    Each row must still fit in a task, so beyond a few tens of millions of members, use
    `rated_set_pages`. No model depends on these arrays.
    """
    pages = rated_set_pages(ratings, axis, page_size)
    sorted_pages = sort_array(collect_list(struct("page", "members")))
    return pages.groupBy(axis.id).agg(
        F.sum(size("members")).alias("n"),
        flatten(sorted_pages["members"]).alias("members"),
    )


def matrix_profile(ratings: DataFrame) -> DataFrame:
    """Compute the size, density and skew of the rating matrix, with one row per axis.

    An id's degree is its number of cells. `co_ratings` is the number of pairs that a naive
    self-join on that axis would produce.
    """
    cells = ratings.select(*ID_COLUMNS).distinct()
    degrees = explode_axes(cells).groupBy(*ID_KEY).agg(count("*").alias("degree"))
    degree = col("degree").cast("decimal(19, 0)")
    axis_stats = degrees.groupBy("axis").agg(
        count("*").alias("ids"),
        F.sum("degree").alias("cells"),
        count_if(col("degree") == 1).alias("singletons"),
        # The exact median stores one count per distinct degree: at most sqrt(2c) for c cells.
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY degree)")
        .cast("long")
        .alias("median_degree"),
        F.max("degree").alias("max_degree"),
        (F.sum(degree * (degree - 1)) / 2).try_cast("long").alias("co_ratings"),
    )
    matrix_stats = axis_stats.agg(
        collect_list(struct("*")).alias("axes"), product("ids").alias("area")
    )
    return matrix_stats.select(inline("axes"), "area").select(
        "axis",
        "ids",
        "cells",
        (col("cells") / col("area")).alias("density"),
        "singletons",
        "median_degree",
        "max_degree",
        "co_ratings",
    )
