"""Encode ids as dense integer indices.

Factorization requires them, and they keep the rows of similarity joins small. Indices follow the
byte order of the ids, so they are deterministic and sort the same way as the ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.axes import AXES, IDX_COLUMNS, Axis, select_axis
from starcast.operators.joins import join_id_fields, lookup
from starcast.operators.ordering import add_row_index
from starcast.operators.ratings import id_means

# Sentinel index for an id that is not in the training data.
UNSEEN = -1


def add_id_index(id_table: DataFrame) -> DataFrame:
    """Add `idx` to an id table: a contiguous zero-based index per axis, in id order."""
    return add_row_index(id_table, ["id"], "idx", per="axis")


def build_index(ratings: DataFrame) -> DataFrame:
    """Build the materialized id table `(axis, id, n, mean, idx)` from valid ratings."""
    return add_id_index(id_means(ratings))


def encode(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Replace `user_id` and `business_id` with `user_idx` and `item_idx` (`UNSEEN` if unknown)."""
    indexed = join_id_fields(rows, index, "idx").fillna(UNSEEN, IDX_COLUMNS)
    column_mapping = {axis.id: axis.idx for axis in AXES}
    return indexed.select(
        *[column_mapping.get(column, column) for column in rows.columns]
    )


def decode_column(
    rows: DataFrame, index: DataFrame, axis: Axis, input_col: str, output_col: str
) -> DataFrame:
    """Replace the index column `input_col` with the corresponding ids, named `output_col`."""
    id_lookup = select_axis(index, axis, "idx", "id").toDF(input_col, "_id")
    columns = [
        col("_id").alias(output_col) if name == input_col else name
        for name in rows.columns
    ]
    return lookup(rows, id_lookup, [input_col], "left").select(*columns)


def decode(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Replace the `user_idx` and `item_idx` columns, if present, with the original ids."""
    for axis in AXES:
        if axis.idx in rows.columns:
            rows = decode_column(rows, index, axis, axis.idx, axis.id)
    return rows
