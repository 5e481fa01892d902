"""Shared helpers that load and filter the input tables for queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.axes import AXES, ID_COLUMNS, Axis, prepend_axis_column
from starcast.operators.joins import union_all
from starcast.operators.matrix import RatingMatrix
from starcast.operators.validation import usable_ratings, usable_requests
from starcast.session import run_concurrently
from starcast.sources.delimited import FileLayout, select_valid_lines, parse_lines
from starcast.sources.tables import read_table
from starcast.sources.text import export_lines


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training ratings."""
    return usable_ratings(read_table(spark, data_dir, "ratings")).select(
        "seq", *ID_COLUMNS, "stars"
    )


def matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build the rating matrix from the valid training ratings."""
    return RatingMatrix.build(ratings(spark, data_dir))


def run_on_both_axes(
    spark: SparkSession,
    data_dir: str,
    query: Callable[[RatingMatrix, Axis], DataFrame],
    axis_column: str = "axis",
) -> DataFrame:
    """Run a query for users and for businesses on a shared matrix, and union the results.

    `axis_column` names the column that identifies each row's axis.
    """
    rating_matrix = matrix(spark, data_dir)

    def run_on_axis(axis: Axis) -> DataFrame:
        return prepend_axis_column(query(rating_matrix, axis), axis, axis_column)

    return union_all(
        run_concurrently(spark, run_on_axis, AXES, rating_matrix.cells.count())
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid requests, without the `stars` column."""
    return usable_requests(read_table(spark, data_dir, "requests")).select(
        "request_id", *ID_COLUMNS
    )


def labeled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid requests that have ground-truth stars."""
    return usable_ratings(read_table(spark, data_dir, "requests")).select(
        *ID_COLUMNS, "stars"
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid feed events, including duplicate deliveries."""
    events = usable_ratings(read_table(spark, data_dir, "rating_feed"))
    return events.select("event_id", *ID_COLUMNS, "stars")


def lines(
    spark: SparkSession, data_dir: str, name: str, layout: FileLayout
) -> DataFrame:
    """Parse a table of raw lines into fields and return the valid rows."""
    return select_valid_lines(parse_lines(read_table(spark, data_dir, name), layout))


def text_files(spark: SparkSession, data_dir: str, name: str, folder: str) -> str:
    """Write a table of raw lines as text files under `folder`, and return their path."""
    return export_lines(read_table(spark, data_dir, name), f"{folder}/{name}")
