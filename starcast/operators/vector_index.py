"""Partition vectors into cells with a cheap upper bound on their dot product with a query.

The cells are the leaves of a k-d tree (Bentley, 1975) built on the principal axes of the points.
Split values are medians of a bounded sample, but every point is indexed, and each node stores the
bounding box and maximum norm of all its points. A query traverses the tree and prunes nodes whose
upper bound is too low, so it visits few nodes regardless of the tree's size.

The highest dot products mostly come from a few high-norm points, which would loosen the bounds
throughout the tree. A large index can isolate those points in a dedicated cell.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, lit, pmod, when, xxhash64

from starcast.functions.vectors import length
from starcast.sources.workspace import materialize

MIN_CELL_SIZE = 16

# Limit the size of the tree, which is broadcast, and of the sample used to fit it.
MAX_DEPTH = 16
SAMPLE_PER_CELL = 8

# The high-norm cell sits outside the tree: its id, its capacity, and the minimum index size for it.
HIGH_NORM_CELL = 0
HIGH_NORM_POINTS = 2048
MIN_SIZE_FOR_HIGH_NORM_CELL = 16 * HIGH_NORM_POINTS

# Maximum number of elements (queries x nodes x dimensions) that a task holds in one matrix.
MAX_MATRIX_SIZE = 2**23


@dataclass(frozen=True)
class BoundingBoxes:
    """Per-node bounds in binary heap layout: the root is 1, node `i` has children `2i`, `2i + 1`.

    `lows` and `highs` are the box corners in the basis `axes`, and `longest` is the maximum norm.
    All values of an empty node are NaN.
    """

    axes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    longest: np.ndarray

    def route(
        self, vectors: np.ndarray, thresholds: np.ndarray, beam_width: int | None
    ) -> pa.Array:
        """Return, for each query, the cells whose upper bound is at least its score threshold.

        If `beam_width` is set, keep only that many nodes per level, those with the highest bounds.
        """
        max_nodes = 2 * (beam_width or len(self.longest) // 2)
        batch_size = max(1, MAX_MATRIX_SIZE // (max_nodes * vectors.shape[1]))
        rotated = vectors @ self.axes
        offsets = range(0, len(vectors), batch_size)
        batches = [
            self._descend(
                rotated[i:][:batch_size], thresholds[i:][:batch_size], beam_width
            )
            for i in offsets
        ]
        return pa.concat_arrays(batches)

    def _descend(
        self, queries: np.ndarray, thresholds: np.ndarray, beam_width: int | None
    ) -> pa.Array:
        query_idx = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(len(self.longest).bit_length() - 2):
            query_idx = query_idx.repeat(2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            upper_bounds = self._ceilings(queries[query_idx], nodes)
            selected = np.flatnonzero(upper_bounds >= thresholds[query_idx])
            if beam_width:
                rank = np.arange(len(selected)) - np.searchsorted(
                    query_idx[selected], query_idx[selected]
                )
                selected = selected[
                    np.lexsort((-upper_bounds[selected], query_idx[selected]))
                ][rank < beam_width]
            query_idx = query_idx[selected]
            nodes = nodes[selected]
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)), nodes
        )

    def _ceilings(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product for each query-node pair.

        This is the tighter of two bounds, one from the box's best corner and one from its distance
        to the query. For the latter, the query is scaled to the node's maximum norm `r`. Its dot
        product with a point at distance `d` is then at most `r * r - d * d / 2`.
        """
        lows = self.lows[nodes]
        highs = self.highs[nodes]
        max_norms = self.longest[nodes]
        corner_bound = np.maximum(queries * lows, queries * highs).sum(axis=1)
        norms = np.linalg.norm(queries, axis=1)
        tiny = np.finfo(float).tiny
        scaled = queries / np.maximum(norms, tiny)[:, None] * max_norms[:, None]
        distance = np.linalg.norm(scaled - scaled.clip(lows, highs), axis=1)
        distance_bound = norms * (
            max_norms - distance * (distance / np.maximum(2 * max_norms, tiny))
        )
        # Add a small tolerance so that floating-point error never prunes a node.
        return np.minimum(corner_bound, distance_bound) + 1e-9 * norms * max_norms


@dataclass(frozen=True)
class VectorIndex:
    """A materialized `(point, vector, cell)` table and the bounding boxes of its k-d tree."""

    points: DataFrame
    boxes: BoundingBoxes
    has_longest_cell: bool = False

    @classmethod
    def build(cls, points: DataFrame, longest_apart: bool = False) -> Self:
        """Build an index over a non-empty `(point, vector)` table.

        With `longest_apart`, a large enough index puts its highest-norm points in `HIGH_NORM_CELL`.
        """
        num_points = points.count()
        depth = min(int(math.log2(max(num_points / MIN_CELL_SIZE, 1))), MAX_DEPTH)
        sample = _sample_vectors(
            points, num_points, min(num_points, SAMPLE_PER_CELL * 2**MAX_DEPTH)
        )
        centred = sample - sample.mean(axis=0)
        centred /= np.abs(centred).max() or 1
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors
        split_dims, medians = _compute_splits(sample @ axes, depth)

        @arrow_udf("cell long, turned array<double>")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            rotated = as_matrix(vectors) @ axes
            rows = np.arange(len(rotated))
            nodes = np.ones(len(rotated), np.int64)
            for _ in range(depth):
                nodes = 2 * nodes + (rotated[rows, split_dims[nodes]] > medians[nodes])
            rotated_array = pa.FixedSizeListArray.from_arrays(
                rotated.ravel(), len(axes)
            )
            fields = {"cell": nodes, "turned": rotated_array.cast(vectors.type)}
            return pa.record_batch(fields).to_struct_array()

        indexed = points.select("point", "vector", assign_cell("vector").alias("at"))
        indexed = materialize(indexed.select("point", "vector", "at.*"))
        longest_apart &= num_points >= MIN_SIZE_FOR_HIGH_NORM_CELL
        if longest_apart:
            indexed = _isolate_high_norm_points(indexed)
        return cls(
            indexed.drop("turned"),
            _compute_bounding_boxes(indexed, axes, depth),
            longest_apart,
        )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of same-dimension vectors to a matrix, one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _isolate_high_norm_points(indexed: DataFrame) -> DataFrame:
    norms = indexed.select(length("vector").alias("length")).orderBy(desc("length"))
    norm_cutoff = norms.limit(HIGH_NORM_POINTS + 1).agg(F.min("length")).first()[0]
    cell = when(length("vector") > norm_cutoff, HIGH_NORM_CELL).otherwise(col("cell"))
    return materialize(indexed.withColumn("cell", cell))


def _sample_vectors(points: DataFrame, num_points: int, sample_size: int) -> np.ndarray:
    sample = points.where(pmod(xxhash64("point"), lit(num_points)) < sample_size).limit(
        sample_size
    )
    return as_matrix(sample.select("vector").toArrow()["vector"].combine_chunks())


def _compute_splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each internal node's highest-variance dimension and the median along it."""
    split_dims = np.zeros(2**depth, np.int64)
    medians = np.zeros(2**depth)
    groups = sample[None]
    for level in range(depth):
        nodes = slice(2**level, 2 ** (level + 1))
        half = groups.shape[1] // 2
        split_dims[nodes] = groups.var(axis=1).argmax(axis=1)
        values = np.take_along_axis(groups, split_dims[nodes, None, None], axis=2)
        medians[nodes] = np.median(values[..., 0], axis=1)
        groups = np.take_along_axis(groups, values.argsort(axis=1), axis=1)
        halves = np.stack([groups[:, :half], groups[:, -half:]], axis=1)
        groups = halves.reshape(-1, half, sample.shape[1])
    return split_dims, medians


def _compute_bounding_boxes(
    indexed: DataFrame, axes: np.ndarray, depth: int
) -> BoundingBoxes:
    coordinates = [col("turned")[i] for i in range(len(axes))]
    corners = [array(*map(agg_fn, coordinates)) for agg_fn in (F.min, F.max)]
    lows, highs = np.full((2, 2 ** (depth + 1), len(axes)), np.nan)
    max_norms = np.full(len(lows), np.nan)
    for cell, *box in (
        indexed.groupBy("cell").agg(*corners, F.max(length("vector"))).collect()
    ):
        lows[cell], highs[cell], max_norms[cell] = box

    for level_start in 2 ** np.arange(depth)[::-1]:
        for values, agg_fn in ((lows, np.fmin), (highs, np.fmax), (max_norms, np.fmax)):
            children = values[2 * level_start : 4 * level_start]
            values[level_start : 2 * level_start] = agg_fn(
                children[::2], children[1::2]
            )
    return BoundingBoxes(axes, lows, highs, max_norms)
