"""Lossless one-byte dictionary encoding for star ratings with low cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    get,
    isnan,
    lit,
    when,
)

MAX_CODES = 127


@dataclass(frozen=True)
class StarCodes:
    """Dictionary encoder for star ratings.

    `values` holds the distinct ratings as strings, or None if there are more than `MAX_CODES`, in
    which case ratings are used as their own codes. Codes are never null, so `collect_list` does
    not drop any.
    """

    values: Sequence[str] | None

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build the dictionary from the `stars` column."""
        distinct_stars = df.select(col("stars").cast("string")).dropna().distinct()
        values = sorted(
            value for (value,) in distinct_stars.limit(MAX_CODES + 1).collect()
        )
        return cls(values if len(values) <= MAX_CODES else None)

    def encode(self, stars_col: str) -> Column:
        """Encode a column of ratings, which must be finite or null."""
        if self.values is None:
            return coalesce(stars_col, lit(float("nan")))
        position = array_position(self._listed("string"), col(stars_col).cast("string"))
        return coalesce(position, lit(0)).cast("tinyint")

    def decode(self, code: Column) -> Column:
        """Decode a code back to its original rating."""
        if self.values is None:
            return when(~isnan(code), code)
        return get(self._listed("double"), code.cast("int") - 1)

    def fit_beside(self, number_col: str) -> Column:
        """Return whether `pack` can store the number alongside two codes without overflow."""
        if self.values is None:
            return lit(False)
        return col(number_col).between(0, 2**31 // self._base**2 - 1)

    def pack(self, number: Column, first_code: Column, second_code: Column) -> Column:
        """Pack a number and two codes into one `int`, preserving the numbers' sort order."""
        return (number * self._base + first_code) * self._base + second_code

    def unpack(self, packed: Column) -> list[Column]:
        """Unpack a value produced by `pack` into its number and two codes."""
        quotient = call_function("div", packed, lit(self._base))
        number = call_function("div", quotient, lit(self._base))
        return [number, quotient % self._base, packed % self._base]

    @property
    def _base(self) -> int:
        return len(self.values) + 1

    def _listed(self, element_type: str) -> Column:
        return lit(list(self.values)).cast(f"array<{element_type}>")
