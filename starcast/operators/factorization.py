"""Alternating least squares (ALS) that shuffles only factors between iterations.

The objective follows Zhou et al. (2008): the sum over ratings of the squared error of the dot
product, plus `reg` times the squared norms of both vectors. There are no bias terms, and duplicate
ratings all count.

The ratings are shuffled once, into the blocks of `starcast.operators.rating_blocks`. A
half-iteration is then one pass over the blocks of an axis: each block reads its incoming messages,
builds and solves the normal equations for its ids, and sends the results to its peer blocks.

Spark's built-in ALS is not used: it holds all ratings of an id in one task, uses single precision,
and its initialization depends on the number of blocks. Here the same ratings and settings produce
the same factors, up to rounding, regardless of partitioning.
"""

import math
import zlib
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    flatten,
    lit,
    transform,
    xxhash64,
)

from starcast.axes import ITEM, USER, Axis, prepend_axis_column
from starcast.functions.vectors import dot
from starcast.operators import normal_equations
from starcast.operators.joins import join_id_fields, union_all
from starcast.operators.rating_blocks import Block, RatingBlocks, unpack
from starcast.sources.workspace import Scratch, materialize

# Larger magnitudes could overflow the normal equations, so the whole problem is scaled down.
LARGEST_STARS = 1e140

# Checkpoint interval for messages, which bounds recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 5

MAIL = "block long, source long, vectors binary, sums binary"

# Number of low-order bytes in a factor that are effectively random. The remaining bytes hold its
# sign and magnitude.
RANDOM_BYTES = 6

# Messages are already compressed, so compressing them again on write only wastes time.
INCOMPRESSIBLE = {"compression": "none", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: rank, iteration count, per-rating regularization and random seed."""

    rank: int = 8
    iterations: int = 10
    reg: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations) < 1 or self.reg <= 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}.")


DEFAULT_ALS = AlsSettings()


@dataclass(frozen=True)
class BlockedRatings:
    """Ratings partitioned into `blocks`, with stars divided by `unit`. Reusable across fits."""

    blocks: RatingBlocks
    unit: float

    @classmethod
    def of(cls, ratings: DataFrame, on: str = "idx") -> Self:
        """Scale the ratings and partition them into blocks. See `factorize` for `on`."""
        count, max_abs_stars = ratings.agg(F.count("*"), F.max(F.abs("stars"))).first()
        unit = max((max_abs_stars or 0) / LARGEST_STARS, 1.0)
        scaled = ratings.withColumn("stars", col("stars") / unit)
        return cls(RatingBlocks.arrange(scaled, count, on), unit)


def factorize(
    ratings: DataFrame | BlockedRatings,
    settings: AlsSettings = DEFAULT_ALS,
    on: str = "idx",
) -> DataFrame:
    """Fit ALS and return a materialized id table `(axis, <on>, n, mean, factors)` for all ids.

    Use `on="idx"` for ratings keyed by integer index and `on="id"` for raw ids. The ratings are
    read more than once, so they must be deterministic.
    """
    return factorize_in_stages(ratings, [settings.iterations], settings, on)[
        settings.iterations
    ]


def factorize_in_stages(
    ratings: DataFrame | BlockedRatings,
    iteration_counts: Collection[int],
    settings: AlsSettings = DEFAULT_ALS,
    on: str = "idx",
) -> dict[int, DataFrame]:
    """Return the `factorize` result for each of `iteration_counts`, from a single training run."""
    with Scratch() as scratch:
        if isinstance(ratings, DataFrame):
            ratings = BlockedRatings.of(ratings, on)
        blocks, unit = ratings.blocks, ratings.unit
        settings = replace(settings, reg=settings.reg / unit)
        unscaled_cols = {
            "mean": col("mean") * unit,
            "factors": transform("factors", lambda factor: factor * math.sqrt(unit)),
        }
        messages = {ITEM: _initial_messages(blocks, settings)}
        snapshots = {}
        for iteration in range(1, max(iteration_counts) + 1):
            if (
                iteration in iteration_counts
                or iteration % ITERATIONS_PER_CHECKPOINT == 0
            ):
                messages[ITEM] = materialize(messages[ITEM], **INCOMPRESSIBLE)
                scratch.keep(blocks.table, messages[ITEM], *snapshots.values())
            messages[USER] = _run_half_iteration(blocks, ITEM, messages[ITEM], settings)
            if iteration in iteration_counts:
                table = union_all(
                    _factors(blocks, axis, messages[axis], settings)
                    for axis in messages
                )
                table = table.withColumns(unscaled_cols).withColumnRenamed("id", on)
                snapshots[iteration] = materialize(table)
            messages[ITEM] = _run_half_iteration(blocks, USER, messages[USER], settings)
        scratch.keep(*snapshots.values())
    return snapshots


def least_squares_factors(rank: int, reg: float) -> Column:
    """Return an aggregate over an id's ratings that computes its least-squares `factors`.

    Each row must have `stars` and the fixed `factors` of the other axis. This is a half-iteration
    for ratings that are used only once and so are not worth partitioning into blocks.
    """
    terms = [f"factors[{i}] * factors[{j}]" for i, j in zip(*np.triu_indices(rank))]
    terms += [f"factors[{i}] * stars" for i in range(rank)]
    stats_col = expr(
        f"array({', '.join(f'sum({term})' for term in terms)}, double(count(*)))"
    )

    @arrow_udf("array<double>")
    def solve(batch: pa.Array) -> pa.Array:
        stats = batch.flatten().to_numpy().reshape(len(batch), -1)
        return _to_list_array(normal_equations.solve_factors(stats, rank, reg))

    return solve(stats_col).alias("factors")


def predict_from_factors(
    encoded: DataFrame, factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Add both factor vectors and `prediction` to encoded rows, dropping rows that lack either."""
    with_factors = join_id_fields(encoded, factors, "factors", on="idx", how="inner")
    return with_factors.withColumn(
        "prediction", dot(USER.factors, ITEM.factors, settings.rank)
    )


def _initial_messages(blocks: RatingBlocks, settings: AlsSettings) -> DataFrame:
    """Initialize user factors from hashes of their ids and return the first messages.

    Each vector's norm is below the square root of the user's rating magnitude (`id_size`).
    """

    def hash_user_id(user_id: Column) -> Column:
        hashes = [
            xxhash64(lit(settings.seed), lit(i), user_id) for i in range(settings.rank)
        ]
        return array(*hashes)

    def initialize_block(row: pa.Table) -> pa.Table:
        block = unpack(row)
        uniform = (
            row["ids"][0].values.to_numpy().reshape(-1, settings.rank) % 2**32 / 2**32
        )
        return _build_outgoing_messages(
            row, block, uniform * np.sqrt(block["id_size"] / settings.rank)[:, None]
        )

    user_blocks = blocks.side(USER).withColumn(
        "ids", flatten(transform("ids", hash_user_id))
    )
    return user_blocks.groupBy("block").applyInArrow(initialize_block, MAIL)


def _run_half_iteration(
    blocks: RatingBlocks, axis: Axis, messages: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve the blocks of `axis` from their incoming messages and return the outgoing messages."""

    def update_block(row: pa.Table, incoming: pa.Table) -> pa.Table:
        block = unpack(row)
        return _build_outgoing_messages(
            row, block, _solve_block(block, incoming, settings)
        )

    axis_blocks = blocks.side(axis).drop("ids", "id_stars", "id_size")
    return (
        axis_blocks.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(update_block, MAIL)
    )


def _factors(
    blocks: RatingBlocks, axis: Axis, messages: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve the blocks of `axis` from their incoming messages and return their id table rows."""

    def build_factor_rows(row: pa.Table, incoming: pa.Table) -> pa.Table:
        block = unpack(row)
        n = block["id_n"]
        factors = _to_list_array(_solve_block(block, incoming, settings))
        columns = [row["ids"][0].values, n, block["id_stars"] / n, factors]
        return pa.table(columns, ["id", "n", "mean", "factors"])

    axis_blocks = blocks.side(axis)
    id_type = axis_blocks.schema["ids"].dataType.elementType.simpleString()
    schema = f"id {id_type}, n long, mean double, factors array<double>"
    cogrouped = axis_blocks.groupBy("block").cogroup(messages.groupBy("block"))
    return prepend_axis_column(cogrouped.applyInArrow(build_factor_rows, schema), axis)


def _solve_block(block: Block, incoming: pa.Table, settings: AlsSettings) -> np.ndarray:
    rank = settings.rank
    sorted_messages = incoming.sort_by("source")
    vectors, peer_stats = (
        np.frombuffer(
            b"".join(map(_decompress_doubles, sorted_messages[name].to_pylist()))
        ).reshape(-1, width)
        for name, width in (
            ("vectors", rank),
            ("sums", normal_equations.stats_row_size(rank)),
        )
    )
    expected_counts = block["slot"].max(initial=-1) + 1, len(block["stubs"])
    if (len(vectors), len(peer_stats)) != expected_counts:
        raise RuntimeError(
            "The ratings changed while they were being arranged in blocks."
        )
    fixed_factors = vectors.take(block["slot"], axis=0)
    num_ids = len(block["id_n"])
    stats = normal_equations.accumulate_stats(
        block["owner"], num_ids, fixed_factors, block["n"], block["stars"]
    )
    np.add.at(stats, block["stubs"], peer_stats)
    return normal_equations.solve_factors(stats, rank, settings.reg)


def _build_outgoing_messages(
    row: pa.Table, block: Block, factors: np.ndarray
) -> pa.Table:
    """Build one `MAIL` row per peer, with the vectors it needs and partial sums for its hot ids."""
    hot_id_mask = block["parcel"] >= 0
    group_idx, owner_idx, n, stars = (
        block[name][hot_id_mask] for name in ("parcel", "owner", "n", "stars")
    )
    partial_stats = normal_equations.accumulate_stats(
        group_idx, 0, factors.take(owner_idx, axis=0), n, stars
    )

    def serialize_per_peer(rows: np.ndarray, counts: np.ndarray) -> pa.Array:
        chunks = np.split(rows, np.cumsum(counts))[:-1]
        return pa.array([_compress_doubles(chunk) for chunk in chunks], pa.binary())

    return pa.table(
        {
            "block": block["peers"],
            "source": pa.repeat(row["block"][0], len(block["peers"])),
            "vectors": serialize_per_peer(
                factors.take(block["routes"], axis=0), block["peer_routes"]
            ),
            "sums": serialize_per_peer(partial_stats, block["peer_parcels"]),
        }
    )


def _compress_doubles(values: np.ndarray) -> bytes:
    """Compress doubles losslessly, Huffman-coding each high-order byte position separately."""
    byte_matrix = np.frombuffer(values.tobytes(), np.uint8).reshape(-1, 8)
    low, high = np.hsplit(byte_matrix, [RANDOM_BYTES])
    compressor = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
    chunks = [
        compressor.compress(column.tobytes()) + compressor.flush(zlib.Z_BLOCK)
        for column in high.T
    ]
    return b"".join([*chunks, compressor.flush(), low.tobytes()])


def _decompress_doubles(packed: bytes) -> bytes:
    """Invert `_compress_doubles`, returning the raw bytes of the doubles."""
    decompressor = zlib.decompressobj()
    high = np.frombuffer(decompressor.decompress(packed), np.uint8).reshape(
        8 - RANDOM_BYTES, -1
    )
    low = np.frombuffer(decompressor.unused_data, np.uint8).reshape(-1, RANDOM_BYTES)
    return np.hstack([low, high.T]).tobytes()


def _to_list_array(vectors: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
    )
