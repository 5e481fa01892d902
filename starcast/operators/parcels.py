"""Shuffle many narrow rows as parcels of columns.

A shuffle compresses rows one after the other, which leaves a few bytes for every number. Sorted and
stored column by column, the same rows take a fraction of that.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.sources.buckets import BucketSpec

# A task gathers this many rows before it packs them, a parcel for each key.
GATHERED_ROWS = 2_000_000


def arrange_in_batches(
    rows: DataFrame, layout: BucketSpec, order: Sequence[str]
) -> DataFrame:
    """What `layout.arrange` gives, with the rows of a key in `order`.

    The key is a long that is never null and has few values. The rows of each must fit in a task.
    """
    key = layout.key
    ascending = [(column, "ascending") for column in (key, *order)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gathered in _coalesce_batches(batches):
            in_order = gathered.sort_by(ascending).combine_chunks()
            keys, *ranges = np.unique(
                in_order[key], return_index=True, return_counts=True
            )
            parcels = [
                _serialize_table(in_order.slice(start, size))
                for start, size in zip(*ranges)
            ]
            yield pa.record_batch(
                [keys, pa.array(parcels, pa.binary())], [key, "parcel"]
            )

    def unpack(received: pa.Table) -> pa.Table:
        parts = [
            pa.ipc.open_stream(parcel.as_buffer()).read_all()
            for parcel in received["parcel"]
        ]
        return pa.concat_tables(parts).sort_by(ascending)

    parcels = layout.arrange(rows.mapInArrow(pack, f"{key} long, parcel binary"))
    return parcels.groupBy(key).applyInArrow(unpack, rows.schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= GATHERED_ROWS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()
