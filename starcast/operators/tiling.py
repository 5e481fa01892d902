"""Handle skew in many-to-many joins by salting keys into tiles of bounded size.

Adaptive query execution sizes a join by its input bytes, so it misses keys that have a moderate row
count on both sides but a huge output. Each such key is split into a grid of tiles: a left row is
replicated across one grid row and a right row across one grid column, so every left-right pair
meets in exactly one tile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    try_mod,
    xxhash64,
)

from starcast.operators.joins import lookup, repartition_by_keys

# Rows per tile from each input, which limits a tile to about a million row pairs.
TILE_SIDE = 1024

TILE_COLUMNS = ["tile_row", "tile_column"]


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_columns: tuple[str, str],
    side: int = TILE_SIDE,
    row_weight: Column | int = 1,
    few_keys: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add `TILE_COLUMNS` to both inputs, replicating each row to every tile it belongs to.

    `id_columns` names one column per input that distinguishes rows with the same key. Keys that fit
    in one tile are not replicated, and keys missing from either input are dropped. The inputs are
    scanned more than once. For rows of unequal size, `row_weight` sets how much each one counts
    towards `side`. Set `few_keys` if one row per key is small enough to broadcast, which avoids a
    shuffle.
    """
    weight, zero = lit(row_weight), lit(0)
    key_weights = left.select(*keys, weight, zero).union(
        right.select(*keys, zero, weight)
    )
    grid_sizes = (
        key_weights.toDF(*keys, "_rows", "_columns")
        .groupBy(*keys)
        .agg(*[ceil(F.sum(dim) / side).alias(dim) for dim in ("_rows", "_columns")])
    )
    # Nearly all keys fit in a single tile. Filtering them out keeps the lookup table small.
    grid_sizes = grid_sizes.where((col("_rows") != 1) | (col("_columns") != 1))
    if few_keys:
        grid_sizes = broadcast(grid_sizes)
    height, width = (coalesce(dim, lit(1)) for dim in ("_rows", "_columns"))

    def add_tile_columns(df: DataFrame, row: Column, column: Column) -> DataFrame:
        matched = lookup(df, grid_sizes, keys, "left").where(height * width > 0)
        return matched.select(
            *df.columns, row.alias(TILE_COLUMNS[0]), column.alias(TILE_COLUMNS[1])
        )

    return (
        add_tile_columns(
            left, _hash_band(id_columns[0], height), _explode_bands(width)
        ),
        add_tile_columns(
            right, _explode_bands(height), _hash_band(id_columns[1], width)
        ),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_columns: tuple[str, str],
    side: int = TILE_SIDE,
) -> DataFrame:
    """Inner join the inputs tile by tile. They are aliased as `l` and `r` in the result."""
    tile_keys = [*keys, *TILE_COLUMNS]
    left, right = (
        repartition_by_keys(df, *tile_keys)
        for df in assign_tiles(left, right, keys, id_columns, side)
    )
    return left.alias("l").join(right.alias("r").hint("merge"), tile_keys)


def _hash_band(id_column: str, num_bands: Column) -> Column:
    return F.abs(try_mod(xxhash64(id_column), num_bands))


def _explode_bands(num_bands: Column) -> Column:
    return explode(sequence(lit(0), num_bands - 1))
