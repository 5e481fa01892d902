"""Join ids onto index pairs that far outnumber the ratings, without shuffling an id per pair.

One join per index column would shuffle the ids from earlier joins with every row. However, pairs
that share a business reference only the raters of that business. The pairs are therefore stored in
blocks by a shared key, and each block receives only the ids it needs: about one per rating overall.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from starcast.axes import Axis
from starcast.operators.joins import lookup, union_all
from starcast.operators.parcels import arrange_in_batches
from starcast.sources.buckets import BucketSpec
from starcast.sources.workspace import Scratch, materialize

# Lower and upper bounds on the average number of rows per block.
BLOCK_ROWS = 50_000, 500_000

# A key is split into tiles if its rows exceed 1 / TILES_PER_BLOCK of an average block.
TILES_PER_BLOCK = 4


def join_id_fields_in_blocks(
    pairs: DataFrame,
    id_table: DataFrame,
    axis_by_column: Mapping[str, Axis],
    *fields: str,
) -> DataFrame:
    """Replace index columns with `fields` of an id table, which must contain every `idx` used.

    `pairs` has the index columns `a` and `b`, and their shared key `via`. `axis_by_column` selects
    which of the three to resolve and gives the axis of each. The field `id` of `a` is added as
    `id_a`, and so on. Other columns pass through unchanged.
    """
    passthrough_schema = pairs.drop("a", "b", "via").schema
    with Scratch() as scratch:
        sorted_pairs = pairs.sortWithinPartitions("via", "b", "a")
        blocks = scratch.result(_arrange(materialize(sorted_pairs, compression="zstd")))

    def build_block_lookup(axis: Axis) -> DataFrame:
        columns = [
            column for column in axis_by_column if axis_by_column[column] == axis
        ]
        block_indices = blocks.select(
            "block", explode(array(*columns)).alias("idx")
        ).distinct()
        axis_ids = id_table.where(col("axis") == axis.name).select(
            "axis", "idx", *fields
        )
        return lookup(
            block_indices.withColumnRenamed("block", "for_block"), axis_ids, ["idx"]
        )

    def join_block(rows: pa.Table, block_lookup: pa.Table) -> pa.Table:
        # This sort order keeps repeated ids close together, so output files compress well.
        rows, id_cols = (
            rows.sort_by([(column, "ascending") for column in ("via", "a", "b")]),
            {},
        )
        for column, axis in axis_by_column.items():
            axis_ids = block_lookup.filter(pc.equal(block_lookup["axis"], axis.name))
            positions = pc.index_in(rows[column], axis_ids["idx"].combine_chunks())
            id_cols |= {
                f"{field}_{column}": axis_ids[field].take(positions) for field in fields
            }
        return pa.table(
            id_cols | {name: rows[name] for name in passthrough_schema.names}
        )

    new_fields = [
        StructField(f"{field}_{column}", id_table.schema[field].dataType)
        for column in axis_by_column
        for field in fields
    ]
    block_lookups = union_all(
        map(build_block_lookup, dict.fromkeys(axis_by_column.values()))
    )
    cogrouped = blocks.groupBy("block").cogroup(block_lookups.groupBy("for_block"))
    return cogrouped.applyInArrow(
        join_block, StructType([*new_fields, *passthrough_schema])
    )


def _arrange(pairs: DataFrame) -> DataFrame:
    """Assign a `block` to materialized pairs and write a temporary table bucketed by it."""
    num_pairs = pairs.count()
    bucket_spec = BucketSpec.sized("block", pairs, num_pairs, *BLOCK_ROWS)
    rows_per_tile = math.ceil((num_pairs + 1) / bucket_spec.count / TILES_PER_BLOCK)
    large_keys = pairs.groupBy("via").count().where(col("count") > rows_per_tile)
    num_bands = ceil(sqrt(col("count") / rows_per_tile)).alias("_bands")
    # Safe to broadcast: there are at most `TILES_PER_BLOCK` large keys per block.
    with_bands = pairs.join(
        broadcast(large_keys.select("via", num_bands)), "via", "left"
    )
    tile_hash = xxhash64(
        "via", *[pmod(xxhash64(column), "_bands") for column in ("a", "b")]
    )
    with_block = with_bands.select(
        pmod(tile_hash, lit(bucket_spec.count)).alias("block"), *pairs.columns
    )
    arranged = arrange_in_batches(with_block, bucket_spec, ["via", "a", "b"])
    return bucket_spec.materialize(arranged, compression="zstd")
