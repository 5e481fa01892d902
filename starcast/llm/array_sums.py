"""Sum large per-task count arrays with a tree reduction, avoiding skew and a driver collect."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.llm.arrays import Batches

BLOCK_CELLS = 2**17

BLOCK_SCHEMA = "start long, lane long, touched binary, counts binary, size long"


def reduce_counts(
    df: DataFrame,
    count_fn: Callable[[Batches], np.ndarray],
    finalize_fn: Callable[[int, np.ndarray], np.ndarray],
    num_partitions: int,
) -> DataFrame:
    """Sum counts across tasks and return `(start, values)`, with each finalized block as bytes.

    Each task calls `count_fn` to turn its batches into an integer matrix with one row per count
    type and one column per cell. Non-zero counts are shuffled in column blocks and summed by a
    tree reduction sized for `num_partitions` tasks. `finalize_fn` receives each block's first
    column index and summed counts.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = count_fn(batches)
        partition_id = TaskContext.get().partitionId()
        for start in range(0, counts.shape[1], BLOCK_CELLS):
            if (block := counts[:, start : start + BLOCK_CELLS]).any():
                yield _pack_block(start, partition_id, block)

    def merge_blocks(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        return pa.table(
            _pack_block(key[0].as_py(), key[1].as_py(), _sum_blocks(blocks))
        )

    def finalize_blocks(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        start = key[0].as_py()
        return pa.table(
            {
                "start": [start],
                "values": [finalize_fn(start, _sum_blocks(blocks)).tobytes()],
            }
        )

    blocks = df.mapInArrow(count_partition, BLOCK_SCHEMA)
    for width in _tree_level_widths(num_partitions):
        grouped = blocks.withColumn("lane", col("lane") % width).groupBy(
            "start", "lane"
        )
        blocks = grouped.applyInArrow(merge_blocks, BLOCK_SCHEMA)
    return blocks.groupBy("start").applyInArrow(
        finalize_blocks, "start long, values binary"
    )


def _tree_level_widths(num_partitions: int, fan_in: int = 128) -> list[int]:
    """Return the number of reducers (`lane` values) at each intermediate level of the tree."""
    widths = [num_partitions]
    while widths[-1] > fan_in:
        widths.append(math.ceil(widths[-1] / fan_in))
    return widths[1:]


def _pack_block(start: int, lane: int, block: np.ndarray) -> pa.RecordBatch:
    """Encode a block as a non-zero bitmap plus counts, byte-shuffled for better compression."""
    nonzero_mask = block.ravel() > 0
    counts = block.ravel().compress(nonzero_mask)
    counts = counts.astype(np.min_scalar_type(counts.max()).newbyteorder("<"))
    byte_planes = counts.view(np.uint8).reshape(len(counts), -1).T.tobytes()
    values = (
        start,
        lane,
        np.packbits(nonzero_mask).tobytes(),
        pa.compress(byte_planes, "zstd", True),
    )
    names = ["start", "lane", "touched", "counts", "size"]
    return pa.record_batch([[value] for value in (*values, len(byte_planes))], names)


def _sum_blocks(blocks: pa.Table) -> np.ndarray:
    total = np.zeros(8 * len(blocks["touched"][0].as_buffer()), np.int64)
    for block in blocks.to_pylist():
        indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(block["touched"], np.uint8)).view(bool)
        )
        byte_planes = np.frombuffer(
            pa.decompress(block["counts"], block["size"], "zstd"), np.uint8
        )
        indexed_planes = enumerate(byte_planes.reshape(-1, len(indices)))
        np.add.at(
            total,
            indices,
            sum(plane.astype(np.int64) << 8 * i for i, plane in indexed_planes),
        )
    return total.reshape(-1, BLOCK_CELLS)
