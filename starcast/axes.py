"""The user and item axes of the rating matrix.

User-based and item-based methods are transposes of each other, so each method is implemented once
and parameterized by an `Axis`. Per-id attributes are stored in *id tables*, which cover both axes
and are keyed by `(axis, id)`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


@dataclass(frozen=True)
class Axis:
    """An axis of the rating matrix and its column names."""

    name: str
    noun: str

    @property
    def other(self) -> Axis:
        return ITEM if self == USER else USER

    @property
    def id(self) -> str:
        return f"{self.noun}_id"

    @property
    def idx(self) -> str:
        return self.column("idx")

    @property
    def n(self) -> str:
        return self.column("n")

    @property
    def mean(self) -> str:
        return self.column("mean")

    @property
    def factors(self) -> str:
        return self.column("factors")

    def column(self, field: str) -> str:
        """Return the column name of an id table field when joined to ratings or requests."""
        return self.id if field == "id" else f"{self.name}_{field}"


USER = Axis(name="user", noun="user")
ITEM = Axis(name="item", noun="business")
AXES = (USER, ITEM)

ID_COLUMNS = [USER.id, ITEM.id]
IDX_COLUMNS = [USER.idx, ITEM.idx]
ID_KEY = ["axis", "id"]


def explode_axes(df: DataFrame) -> DataFrame:
    """Explode each row into a user row and a business row, keyed by `(axis, id)`."""
    keys = [
        struct(lit(axis.name).alias("axis"), col(axis.id).alias("id")) for axis in AXES
    ]
    return df.select(inline(array(*keys)), "*")


def select_axis(id_table: DataFrame, axis: Axis, *fields: str) -> DataFrame:
    """Filter an id table to one axis and select aliased fields (e.g. `mean` as `user_mean`)."""
    aliased_cols = [col(field).alias(axis.column(field)) for field in fields]
    return id_table.where(col("axis") == axis.name).select(*aliased_cols)


def prepend_axis_column(
    df: DataFrame, axis: Axis, column_name: str = "axis"
) -> DataFrame:
    """Add the axis name as the first column."""
    return df.select(lit(axis.name).alias(column_name), "*")
