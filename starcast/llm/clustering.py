"""Exact k-means on integer vectors, using compact approximations to avoid most full reads.

The approximations from `starcast.llm.va_file` are stored in one table and the full vectors in
another, bucketed by id so that it is never shuffled. Each iteration scans the approximations. A
vector is skipped if its distance bounds leave a single candidate centroid, the same as in the
previous iteration, since it cannot change any cluster sum. The remaining vectors are fetched to
resolve candidates with overlapping bounds and to update the sums incrementally. All arithmetic is
exact, so the result does not depend on partitioning or task retries.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, forall, lit, sha2, size, transform

from starcast.functions.values import is_finite
from starcast.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    parent_indices,
    flatten_lists,
)
from starcast.llm.corpus import materialize_compact
from starcast.llm.va_file import QuantizationGrid, candidate_centroid_mask
from starcast.sources.buckets import BucketSpec
from starcast.sources.workspace import Scratch

CELL_BITS = 6

# Minimum and maximum number of components per bucket of full vectors.
BUCKET_COMPONENTS = 2**19, 2**25

# Maximum number of distance bounds in the lookup tables for one set of centroids (256 MB).
MAX_TABLE_ENTRIES = 2**25

# Maximum number of entries (components times centroids) that a task processes at once.
STEP_ENTRIES = 2**22

ASSIGNMENTS = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class KMeansResult:
    """The `centroids`, and `assignments` as `(vec_id, cluster, distance)` with squared distances.

    `fetched` holds the number of full vectors fetched in each iteration.
    """

    centroids: np.ndarray
    assignments: DataFrame
    fetched: list[int]


def quantize(embeddings: DataFrame, dimensions: int, scale: int = 1024) -> DataFrame:
    """Return `(vec_id, vector)`, with each `embedding` multiplied by `scale` and floored.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are
    dropped. Other columns are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    is_valid = (size(embedding) == dimensions) & forall(embedding, is_finite)
    vector = transform(embedding, lambda component: floor(component * scale))
    return embeddings.where(is_valid).select("vec_id", vector.alias("vector"))


def k_means(
    vectors: DataFrame, k: int, rounds: int = 10, seed: int = 0, bits: int = CELL_BITS
) -> KMeansResult:
    """Cluster the output of `quantize` with Lloyd's algorithm. `bits` affects only performance.

    The initial centroids are the `k` vectors with the lowest SHA-256 of `<seed>:<vec_id>`, or all
    vectors if there are fewer. Each vector is assigned to its nearest centroid, with ties going to
    the lowest index. Each iteration replaces a centroid with the floored mean of its vectors; the
    centroid of an empty cluster is unchanged.

    Rows with a null `vec_id` are skipped, and duplicate ids keep the greatest vector. Other columns
    are ignored, and empty input yields no centroids and no rows. Raises `OverflowError` if the
    components are so large that a squared distance might not fit in 64 bits.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError(
            f"k must be positive and bits between 1 and 8, not {k} and {bits}."
        )
    rows = vectors.select(col("vec_id").cast("long"), "vector").dropna()
    num_components = rows.agg(F.sum(size("vector"))).first()[0]
    if not num_components:
        empty_df = rows.select("vec_id", lit(0), lit(0).cast("long")).limit(0)
        return KMeansResult(
            np.empty((0, 0)), empty_df.toDF("vec_id", "cluster", "distance"), []
        )

    with Scratch() as scratch:
        index = _VectorFile.build(rows, num_components, bits)
        prev_centroids, centroids = None, index.seeds(k, seed)
        # One row per cluster: the component-wise sums of its vectors, then the vector count.
        totals, fetch_counts = (
            np.zeros((len(centroids), centroids.shape[1] + 1), object),
            [],
        )
        while len(fetch_counts) < rounds and not np.array_equal(
            prev_centroids, centroids
        ):
            deltas, num_fetched = index.changes(prev_centroids, centroids)
            totals += deltas
            fetch_counts.append(num_fetched)
            non_empty = totals[:, -1] > 0
            prev_centroids, centroids = centroids, centroids.copy()
            centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
        return KMeansResult(
            centroids,
            scratch.result(materialize_compact(index.assign(centroids))),
            fetch_counts,
        )


@dataclass(frozen=True)
class _VectorFile:
    """The `full` vectors, and their `approximations` as `(vec_id, code)`."""

    grid: QuantizationGrid
    full: DataFrame
    approximations: DataFrame

    @classmethod
    def build(cls, rows: DataFrame, num_components: int, bits: int) -> Self:
        bucket_spec = BucketSpec.sized(
            "vec_id", rows, num_components, *BUCKET_COMPONENTS
        )
        grouped = bucket_spec.arrange(rows).groupBy("vec_id")
        full_df = bucket_spec.materialize(grouped.agg(F.max("vector").alias("vector")))
        grid = QuantizationGrid.fit(full_df, bits)
        encoded_df = full_df.mapInArrow(
            partial(_encode_vectors, grid), "vec_id long, code binary"
        )
        return cls(grid, full_df, materialize_compact(encoded_df))

    def seeds(self, k: int, seed: int) -> np.ndarray:
        if 2 * k * self.grid.marks.size > MAX_TABLE_ENTRIES:
            raise ValueError(
                f"The lookup tables for {k} centroids need fewer bits per cell."
            )
        sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        return np.array(
            [row.vector for row in self.full.orderBy(sort_key).take(k)], np.int64
        )

    def changes(
        self, before: np.ndarray | None, after: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the deltas to the cluster totals and the number of full vectors fetched."""
        schema = "cluster long, place long, change long, fetched long"
        partials_df = self._fetch(before, after).mapInArrow(
            partial(_compute_centroid_deltas, before, after), schema
        )
        agg_exprs = F.sum(col("change").cast("decimal(28, 0)")), F.sum("fetched")
        rows = partials_df.groupBy("cluster", "place").agg(*agg_exprs).collect()
        deltas = np.zeros((len(after), after.shape[1] + 1), object)
        for cluster, position, delta, _ in rows:
            deltas[cluster, position] = int(delta)
        return deltas, rows[0][-1] if rows else 0

    def assign(self, centroids: np.ndarray) -> DataFrame:
        return self._fetch(None, centroids).mapInArrow(
            partial(_assign_clusters, centroids), ASSIGNMENTS
        )

    def _fetch(self, before: np.ndarray | None, after: np.ndarray) -> DataFrame:
        """Fetch vectors that may have changed cluster, with old and new candidate centroids."""
        schema = "vec_id long, before array<long>, after array<long>"
        candidates_df = self.approximations.mapInArrow(
            partial(_scan, self.grid, before, after), schema
        )
        return candidates_df.join(self.full.hint("merge"), "vec_id")


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_lists(batch["vector"])[0].reshape(len(batch), -1)


def _split_batches(batches: Batches, centroids: np.ndarray) -> Batches:
    max_rows = max(STEP_ENTRIES // centroids.size, 1)
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _encode_vectors(grid: QuantizationGrid, batches: Batches) -> Batches:
    for batch in batches:
        codes = grid.encode(_batch_to_matrix(batch))
        packed = binary_array(codes.ravel(), np.full(len(codes), codes.shape[1]))
        yield pa.record_batch({"vec_id": batch["vec_id"], "code": packed})


def _scan(
    grid: QuantizationGrid,
    before: np.ndarray | None,
    after: np.ndarray,
    batches: Batches,
) -> Batches:
    old_tables = None if before is None else grid.lookup_tables(before)
    new_tables = grid.lookup_tables(after)
    for batch in _split_batches(batches, after):
        cells = grid.decode(flatten_bytes(batch["code"])[0].reshape(len(batch), -1))
        new_mask = candidate_centroid_mask(cells, new_tables)
        old_mask = (
            np.zeros_like(new_mask)
            if before is None
            else candidate_centroid_mask(cells, old_tables)
        )
        needs_fetch = (new_mask.sum(axis=1) > 1) | (old_mask != new_mask).any(axis=1)
        candidate_lists = [
            list_array(mask.nonzero()[1], mask.sum(axis=1))
            for mask in (old_mask[needs_fetch], new_mask[needs_fetch])
        ]
        ids = batch["vec_id"].filter(needs_fetch)
        yield pa.record_batch([ids, *candidate_lists], ["vec_id", "before", "after"])


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, candidates: pa.Array
) -> np.ndarray:
    """Return each vector's nearest candidate, computing distances only if it has several."""
    clusters, counts = flatten_lists(candidates)
    rows = parent_indices(counts)
    distances = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    distances[rows, clusters] = 0
    ambiguous = rows, clusters = rows[counts[rows] > 1], clusters[counts[rows] > 1]
    distances[ambiguous] = ((vectors[rows] - centroids[clusters]) ** 2).sum(axis=1)
    return distances.argmin(axis=1)


def _compute_centroid_deltas(
    before: np.ndarray | None, after: np.ndarray, batches: Batches
) -> Batches:
    deltas = np.zeros((len(after), after.shape[1] + 1), np.int64)
    num_fetched = 0
    for batch in _split_batches(batches, after):
        vectors = _batch_to_matrix(batch)
        augmented = np.column_stack([vectors, np.ones(len(vectors), np.int64)])
        np.add.at(deltas, _nearest_centroids(vectors, after, batch["after"]), augmented)
        if before is not None:
            np.subtract.at(
                deltas, _nearest_centroids(vectors, before, batch["before"]), augmented
            )
        num_fetched += len(batch)
    cluster, position = np.indices(deltas.shape).reshape(2, -1)
    columns = [cluster, position, deltas.ravel(), np.full(deltas.size, num_fetched)]
    yield pa.record_batch(columns, ["cluster", "place", "change", "fetched"])


def _assign_clusters(centroids: np.ndarray, batches: Batches) -> Batches:
    for batch in _split_batches(batches, centroids):
        vectors = _batch_to_matrix(batch)
        cluster = _nearest_centroids(vectors, centroids, batch["after"])
        distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
        columns = [batch["vec_id"], cluster.astype(np.int32), distance]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])
