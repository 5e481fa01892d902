"""Partition ratings into fixed blocks, with routing tables for exchanging factor vectors.

Each id has a home block, and each rating is stored twice: with its user and with its business. The
block of the rating's other id is its *peer*. Two peers store the same shared ratings, so each can
independently derive which vectors to send and in which order the other's will arrive. Messages
therefore carry no ids, and a vector is sent once to each block that needs it. Ids of one community
are co-located, which keeps that fan-out small regardless of the total number of blocks.

A *hot* id would skew its home block, so its ratings are stored only with their other ids. Those
blocks compute partial sums for it, and its home block keeps only a *stub* for each of them. Ratings
between two hot ids are aggregated into one entry, which is stored in both blocks.

Ratings are routed to blocks by hashed ids (*tags*). The original id is sent only to its home block.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starcast.axes import AXES, ID_KEY, Axis
from starcast.operators.communities import assign_home_blocks
from starcast.operators.joins import lookup
from starcast.operators.tags import make_id_hasher
from starcast.sources.buckets import BucketSpec
from starcast.sources.workspace import Scratch, materialize

# Lower and upper bounds on the average number of ratings per block.
BLOCK_RATINGS = 50_000, 1_000_000

# Up to this many blocks, vector fan-out is so small that community detection is not worth the cost.
FEW_BLOCKS = 8

# An id is hot if it has more than 1 / HOT_IDS_PER_BLOCK of an average block's ratings.
HOT_IDS_PER_BLOCK = 4

# Maximum number of hot id tags to broadcast. Above this, use a shuffle join.
MAX_BROADCAST_IDS = 2**20

# Arrays stored as raw bytes in each block alongside `ids`. Ids are referenced by index into `ids`.
ARRAYS = {
    # Per id: rating count, rating sum and maximum absolute rating.
    "id_n": np.int64,
    "id_stars": np.float64,
    "id_size": np.float64,
    # Per entry: id index, index of the other id among incoming vectors, rating count, rating sum,
    # and the row of outgoing partial sums that it contributes to, or -1.
    "owner": np.int32,
    "slot": np.int32,
    "n": np.int64,
    "stars": np.float64,
    "parcel": np.int32,
    # The id index of each row of incoming partial sums, and of each outgoing vector.
    "stubs": np.int32,
    "routes": np.int32,
    # Peer blocks in ascending order, and the number of vectors and partial sums sent to each.
    "peers": np.int64,
    "peer_routes": np.int32,
    "peer_parcels": np.int32,
}

Block = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class RatingBlocks:
    """An intermediate `table` with one row per `block` and one column per axis, bucketed by block."""

    table: DataFrame

    @classmethod
    def arrange(cls, ratings: DataFrame, count: int, on: str) -> Self:
        """Partition `count` ratings into blocks. `on` names the field that identifies their ids."""
        bucket_spec = BucketSpec.sized("block", ratings, count, *BLOCK_RATINGS)
        hot_threshold = count / bucket_spec.count / HOT_IDS_PER_BLOCK
        with Scratch() as scratch:
            entries, id_mapping = _build_block_entries(
                ratings, on, bucket_spec.count, hot_threshold
            )
            array_fields = ", ".join(f"{name}: binary" for name in ARRAYS)
            side_type = (
                f"struct<ids: array<{dict(id_mapping.dtypes)['id']}>, {array_fields}>"
            )
            schema = ", ".join(
                ["block long", *[f"{axis.name}_side {side_type}" for axis in AXES]]
            )
            entries, id_mapping = (
                bucket_spec.arrange(df).groupBy("block") for df in (entries, id_mapping)
            )
            packed = entries.cogroup(id_mapping).applyInArrow(_pack_block, schema)
            return cls(
                scratch.result(bucket_spec.materialize(packed, compression="zstd"))
            )

    def side(self, axis: Axis) -> DataFrame:
        """Return `block`, `ids` and the `ARRAYS` of one axis. Grouping by block needs no shuffle."""
        return self.table.select("block", f"{axis.name}_side.*")


def unpack(row: pa.Table) -> Block:
    """Deserialize the `ARRAYS` columns that are present in a row of `RatingBlocks.side`."""
    array_names = ARRAYS.keys() & row.column_names
    return {
        name: np.frombuffer(row[name][0].as_buffer(), ARRAYS[name])
        for name in array_names
    }


def _build_block_entries(
    ratings: DataFrame, on: str, num_blocks: int, hot_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Build one entry per axis and rating, aggregating those of hot ids. Stubs have a null `other`.

    Entries use tags in place of ids. Also returns the `(block, axis, id, tag)` mapping for each id.
    """
    id_structs = [
        struct(lit(axis_index).alias("axis"), col(axis.column(on)).alias("id"))
        for axis_index, axis in enumerate(AXES)
    ]
    id_mapping = materialize(
        ratings.select(inline(array(*id_structs))).groupBy(*ID_KEY).count()
    )
    hash_id = make_id_hasher(id_mapping)
    id_mapping = id_mapping.withColumn("tag", hash_id("id"))

    tagged_ratings = ratings.select(
        *[hash_id(axis.column(on)).alias(axis.name) for axis in AXES], "stars"
    )
    for axis_index, axis in enumerate(AXES):
        hot_ids = id_mapping.where(
            (col("axis") == axis_index) & (col("count") > hot_threshold)
        )
        hot_ids = hot_ids.select(col("tag").alias(axis.name), "count")
        if len(AXES) * HOT_IDS_PER_BLOCK * num_blocks <= MAX_BROADCAST_IDS:
            hot_ids = broadcast(hot_ids)
        tagged_ratings = lookup(tagged_ratings, hot_ids, [axis.name], "left")
        tagged_ratings = tagged_ratings.withColumn(
            axis.column("is_hot"), isnotnull("count")
        ).drop("count")

    assign_block = _make_block_assigner(
        tagged_ratings, num_blocks, hot_threshold * HOT_IDS_PER_BLOCK
    )
    for axis_index, axis in enumerate(AXES):
        tagged_ratings = assign_block(
            tagged_ratings, axis.column("home"), _node_hash(lit(axis_index), axis.name)
        )
    id_mapping = assign_block(
        id_mapping.drop("count"), "block", _node_hash(col("axis"), "tag")
    )

    def build_entry(axis: Axis) -> Column:
        return struct(
            col(axis.column("home")).alias("block"),
            col(axis.other.column("home")).alias("peer"),
            lit(AXES.index(axis)).alias("axis"),
            col(axis.name).alias("id"),
            col(axis.other.name).alias("other"),
            col(axis.column("is_hot")).alias("is_hot"),
            col(axis.other.column("is_hot")).alias("other_is_hot"),
        )

    entries = tagged_ratings.select(inline(array(*map(build_entry, AXES))), "stars")
    non_hot_entries = entries.where(~col("is_hot")).withColumns(
        {"n": lit(1), "size": F.abs("stars")}
    )
    hot_entries = (
        entries.where("is_hot")
        .withColumn("other", when(col("other_is_hot"), col("other")))
        .groupBy(*entries.drop("stars").columns)
        .agg(F.sum("stars"), F.count("*"), F.max(F.abs("stars")))
    )
    return non_hot_entries.union(hot_entries), id_mapping


def _node_hash(axis: Column, tag_column: str) -> Column:
    """Return a 32-bit hash of an id. Collisions are harmless: those ids just share a home block."""
    return F.hash(axis, tag_column)


def _make_block_assigner(
    tagged_ratings: DataFrame, num_blocks: int, ratings_per_block: float
) -> Callable[[DataFrame, str, Column], DataFrame]:
    """Return a function that adds a named column with the home block of a `_node_hash`."""
    assignments = None
    if num_blocks > FEW_BLOCKS:
        nodes = {
            axis.name: _node_hash(lit(axis_index), axis.name)
            for axis_index, axis in enumerate(AXES)
        }
        non_hot = tagged_ratings.where(
            ~greatest(*[axis.column("is_hot") for axis in AXES])
        )
        assignments = assign_home_blocks(
            non_hot.withColumns(nodes).select(*nodes), num_blocks, ratings_per_block
        )

    def assign_block(df: DataFrame, output_column: str, node: Column) -> DataFrame:
        fallback_block = pmod(xxhash64(node), lit(num_blocks))
        if assignments is None:
            return df.withColumn(output_column, fallback_block)
        df = lookup(df.withColumn("node", node), assignments, ["node"], "left")
        return df.withColumn(output_column, coalesce("home", fallback_block)).drop(
            "node", "home"
        )

    return assign_block


def _pack_block(entries: pa.Table, names: pa.Table) -> pa.Table:
    sides = {
        f"{axis.name}_side": _pack_axis(
            *[
                table.filter(pc.equal(table["axis"], axis_index))
                for table in (entries, names)
            ]
        )
        for axis_index, axis in enumerate(AXES)
    }
    return pa.table({"block": entries["block"][:1], **sides})


def _pack_axis(entries: pa.Table, names: pa.Table) -> pa.StructArray:
    peer, n, stars, max_abs, is_hot, other_is_hot = (
        entries[name].to_numpy()
        for name in ("peer", "n", "stars", "size", "is_hot", "other_is_hot")
    )
    (tags, id_index), (_, other_index) = _factorize_ids(entries["id"]), _factorize_ids(
        entries["other"]
    )
    ids = (
        names["id"]
        .combine_chunks()
        .take(pc.index_in(tags, names["tag"].combine_chunks()))
    )
    if ids.null_count or len(ids) != len(names):
        raise RuntimeError(
            "The ratings changed while they were being arranged in blocks."
        )
    is_stub = is_hot & ~other_is_hot
    in_partial_sum = other_is_hot & ~is_hot

    # Messages are ordered by peer and then by id, so both blocks can derive the order locally.
    inbound = peer << 32 | other_index
    outbound = peer << 32 | id_index
    routes = np.unique(outbound[~in_partial_sum])
    partial_sum_keys = np.unique(inbound[in_partial_sum])
    peers = np.unique(peer)
    id_max_abs = np.zeros(len(ids))
    np.maximum.at(id_max_abs, id_index, max_abs)

    def count_per_peer(message_keys: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(peers, message_keys >> 32), minlength=len(peers)
        )

    arrays = {
        "id_n": np.bincount(id_index, n),
        "id_stars": np.bincount(id_index, stars),
        "id_size": id_max_abs,
        "owner": id_index[~is_stub],
        "slot": np.unique(inbound[~is_stub], return_inverse=True)[1],
        "n": n[~is_stub],
        "stars": stars[~is_stub],
        "parcel": np.where(
            in_partial_sum, np.searchsorted(partial_sum_keys, inbound), -1
        )[~is_stub],
        "stubs": np.sort(outbound[is_stub]) % 2**32,
        "routes": routes % 2**32,
        "peers": peers,
        "peer_routes": count_per_peer(routes),
        "peer_parcels": count_per_peer(partial_sum_keys),
    }
    serialized = [
        pa.array([arrays[name].astype(dtype).tobytes()])
        for name, dtype in ARRAYS.items()
    ]
    id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
    return pa.StructArray.from_arrays([id_list, *serialized], ["ids", *ARRAYS])


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ids and the index of each input id among them."""
    distinct_ids = ids.unique().sort()
    return distinct_ids, pc.index_in(ids, distinct_ids).to_numpy()
