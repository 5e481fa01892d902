"""Exact top-k search by dot product or cosine similarity, without a full cross join.

A query first probes the high-norm cell of a `VectorIndex`, if there is one, and then the most
promising cells. The k-th best score so far is its pruning threshold (the `floor` column). Each
later pass probes only cells whose upper bound meets that threshold, and the final pass probes all
such cells. Spark routes the queries to the cells, and NumPy scores one bounded tile at a time.

Cells are small, and a query probes many adjacent ones. The cells of a subtree are therefore grouped
into a *shard*, and a query is sent to each shard once, with a bitmask of the cells to probe there.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    arrow_udf,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    get,
    lit,
    posexplode,
    shiftright,
    sort_array,
    when,
)

from starcast.functions.vectors import unit
from starcast.operators.joins import lookup, repartition_by_keys
from starcast.operators.ordering import top_k
from starcast.operators.tiling import TILE_COLUMNS, assign_tiles
from starcast.operators.vector_index import HIGH_NORM_CELL, VectorIndex, as_matrix
from starcast.sources.workspace import materialize

SCORES_SCHEMA = "query string, point string, score double"

# Number of queries and of points per tile, which keeps the score matrix to about 32 MB.
TILE_SIDE = 2048

# Tree levels per shard, chosen so that a bitmask of the shard's cells fits in a long.
SHARD_LEVELS = 6

# Weight of an excluded pair relative to a query when sizing tiles.
EXCLUSION_BULK = 1 / 32

# Number of cells that a query probes to establish its score threshold.
INITIAL_PROBE_CELLS = 6

# Duplicates kept per vector beyond k. A query that excludes more than this searches all points.
EXTRA_DUPLICATES = 40


def top_dot_products(
    queries: DataFrame, points: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return `(query, point, score, rank)` for each query's top `k` points by dot product.

    The inputs are `(query, vector)` and `(point, vector)` with string ids, and optionally the
    `(query, point)` pairs to exclude from the results. Ties are broken by ascending point id.

    Among points with identical vectors only the lowest few ids are searched, so large groups of
    duplicates are cheap. The rare queries that exclude too many of those fall back to searching
    all points.
    """
    if points.isEmpty():
        return _empty_results(points)

    def search(query_subset: DataFrame, point_subset: DataFrame) -> DataFrame:
        index = VectorIndex.build(point_subset, longest_apart=True)
        return _search_index(query_subset, index, k, excluded)

    candidates = _limit_duplicate_vectors(points, k + EXTRA_DUPLICATES)
    capped_vectors = candidates.where(col("rank") == k + EXTRA_DUPLICATES).select(
        "vector"
    )
    if excluded is None or capped_vectors.isEmpty():
        return search(queries, candidates)

    exhausted = lookup(
        excluded, candidates.join(capped_vectors, "vector"), ["point"]
    ).distinct()
    exhausted = (
        exhausted.groupBy("query", "vector")
        .count()
        .where(col("count") > EXTRA_DUPLICATES)
    )
    fallback_queries = materialize(queries.join(exhausted, "query", "left_semi"))
    regular_queries = queries.join(fallback_queries, "query", "left_anti")
    return search(regular_queries, candidates).unionByName(
        search(fallback_queries, points)
    )


def nearest_by_cosine(points: DataFrame, k: int) -> DataFrame:
    """Return `(query, point, score, rank)` for each point's `k` nearest other points by cosine.

    A zero vector has similarity 0 with every vector. Ties are broken by ascending point id. Points
    with the same direction share one query, and only their `k + 1` lowest ids can be returned.
    """
    if points.isEmpty():
        return _empty_results(points)
    normalized = points.select("point", unit("vector").alias("vector"))
    candidates = _limit_duplicate_vectors(normalized, k + 1)
    queries = candidates.where(col("rank") == 1).select(
        col("point").alias("query"), "vector"
    )
    results = _search_index(queries, VectorIndex.build(candidates), k + 1, None)

    point_to_query = lookup(
        normalized.toDF("copy", "vector"), queries, ["vector"]
    ).select("copy", "query")
    neighbors = lookup(point_to_query, results, ["query"]).where(
        col("copy") != col("point")
    )
    return _top_k_per_query(
        neighbors.select(col("copy").alias("query"), "point", "score"), k
    )


def _limit_duplicate_vectors(points: DataFrame, max_per_vector: int) -> DataFrame:
    return materialize(top_k(points, ["vector"], [asc("point")], max_per_vector))


def _search_index(
    queries: DataFrame, index: VectorIndex, k: int, excluded: DataFrame | None
) -> DataFrame:
    broadcast_boxes = queries.sparkSession.sparkContext.broadcast(index.boxes)

    def find_candidate_cells(beam_width: int | None) -> Column:
        @arrow_udf("array<long>")
        def route(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            return broadcast_boxes.value.route(
                as_matrix(vectors), thresholds.to_numpy(), beam_width
            )

        return sort_array(route("vector", "floor"))

    def probe_cells(routes: DataFrame, points: DataFrame) -> DataFrame:
        exploded_cells = posexplode("cells").alias("place", "cell")
        probes = routes.select("query", "vector", "floor", "cells", exploded_cells)
        return _score_probes(probes, points, k, exclusions)

    def plan_next_pass(
        routes: DataFrame, results: DataFrame | None, beam_width: int | None
    ) -> DataFrame:
        if results is not None:
            kth_scores = results.where(col("rank") == k).select("query", "score")
            routes = routes.join(kth_scores, "query", "left")
            routes = routes.withColumn("floor", coalesce("score", "floor")).drop(
                "score"
            )
        return materialize(
            routes.withColumn(
                "cells", array_except(find_candidate_cells(beam_width), "cells")
            )
        )

    def merge_top_k(results: DataFrame | None, scores: DataFrame) -> DataFrame:
        return _top_k_per_query(
            scores if results is None else results.drop("rank").unionByName(scores), k
        )

    exclusions = results = None
    if excluded is not None:
        point_shards = index.points.select(
            "point", _cell_to_shard(col("cell")).alias("shard")
        )
        exclusions = materialize(
            lookup(excluded, point_shards, ["point"]).select("query", "point", "shard")
        )

    is_high_norm = col("cell") == HIGH_NORM_CELL
    initial_state = {
        "floor": lit(-math.inf),
        "cells": lit([HIGH_NORM_CELL]).cast("array<long>"),
    }
    routes, tree_points = queries.withColumns(initial_state), index.points.where(
        ~is_high_norm
    )
    if index.has_longest_cell:
        results = materialize(
            _top_k_per_query(probe_cells(routes, index.points.where(is_high_norm)), k)
        )
    routes = plan_next_pass(routes, results, INITIAL_PROBE_CELLS)
    results = materialize(merge_top_k(results, probe_cells(routes, tree_points)))
    return merge_top_k(
        results, probe_cells(plan_next_pass(routes, results, None), tree_points)
    )


def _score_probes(
    probes: DataFrame, points: DataFrame, k: int, exclusions: DataFrame | None
) -> DataFrame:
    """Return `(query, point, score)` for a query's top `k` points per tile that meet its threshold.

    Each probe holds its query's `cells` in ascending order, and the index (`place`) of its own
    `cell` in that array. `exclusions` holds the excluded pairs, each with the `shard` of its point.
    """
    shard = _cell_to_shard(col("cell")).alias("shard")
    query_side = _group_probes_by_shard(probes).withColumn("bulk", lit(1.0))
    if exclusions is not None:
        exclusions = exclusions.withColumn("bulk", lit(EXCLUSION_BULK))
        query_side = query_side.unionByName(exclusions, allowMissingColumns=True)
    point_side = points.select("point", "vector", "cell", shard, lit(1.0).alias("bulk"))
    query_side, point_side = assign_tiles(
        query_side,
        point_side,
        ["shard"],
        ("query", "point"),
        TILE_SIDE,
        col("bulk"),
        few_keys=True,
    )
    tile_keys = ["shard", *TILE_COLUMNS]
    tiles = (
        repartition_by_keys(query_side, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(repartition_by_keys(point_side, *tile_keys).groupBy(*tile_keys))
    )
    return tiles.applyInArrow(
        lambda query_rows, candidates: _score_tile(query_rows, candidates, k),
        SCORES_SCHEMA,
    )


def _cell_to_shard(cell: Column) -> Column:
    return shiftright(cell, SHARD_LEVELS)


def _group_probes_by_shard(probes: DataFrame) -> DataFrame:
    """Return one row per query and `shard`, with a bitmask (`stops`) of the cells to probe."""

    def set_cell_bit(acc: Column, cell: Column) -> Column:
        bit_index = (cell % 2**SHARD_LEVELS).cast("int")
        bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
        return when(_cell_to_shard(cell) == shard, acc.bitwiseOR(bit)).otherwise(acc)

    shard = _cell_to_shard(col("cell"))
    previous_shard = _cell_to_shard(get("cells", col("place") - 1))
    lookahead_cells = F.slice("cells", col("place") + 1, 2**SHARD_LEVELS)
    cell_mask = aggregate(lookahead_cells, lit(0).cast("long"), set_cell_bit).alias(
        "stops"
    )
    first_probes = probes.where(~shard.eqNullSafe(previous_shard))
    return first_probes.select(
        "query", "vector", "floor", shard.alias("shard"), cell_mask
    )


def _score_tile(query_rows: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Score one tile for `_score_probes`. `query_rows` with null `stops` are excluded pairs."""
    queries, candidates = query_rows.filter(
        pc.is_valid(query_rows["stops"])
    ), candidates.sort_by("point")
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        query_vectors, point_vectors = (
            as_matrix(t["vector"].combine_chunks()) for t in (queries, candidates)
        )
        cell_masks = queries["stops"].to_numpy()
        thresholds = queries["floor"].to_numpy()
        cells = candidates["cell"].to_numpy() % 2**SHARD_LEVELS
        is_excluded = _exclusion_mask(query_rows, queries, candidates)
        for cell in np.unique(cells):
            rows = np.flatnonzero(cell_masks >> cell & 1)
            columns = np.flatnonzero(cells == cell)
            scores = query_vectors[rows] @ point_vectors[columns].T
            scores[is_excluded[np.ix_(rows, columns)]] = -np.inf
            cell_k = min(k, len(columns))
            cutoffs = np.maximum(
                np.partition(scores, -cell_k, axis=1)[:, -cell_k], thresholds[rows]
            )
            hits = np.nonzero((scores >= cutoffs[:, None]) & (scores > -np.inf))
            results.append((rows[hits[0]], columns[hits[1]], scores[hits]))

    rows, columns, scores = map(np.concatenate, zip(*results))
    order = np.lexsort((columns, -scores, rows))
    top_idx = order[
        np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    ids = [
        queries["query"].take(rows[top_idx]),
        candidates["point"].take(columns[top_idx]),
    ]
    return pa.table([*ids, scores[top_idx]], ["query", "point", "score"])


def _exclusion_mask(
    query_rows: pa.Table, queries: pa.Table, candidates: pa.Table
) -> np.ndarray:
    """Return a boolean query-by-candidate matrix that marks the excluded pairs of a tile."""
    is_excluded = np.zeros((len(queries), len(candidates)), bool)
    if "point" in query_rows.column_names:
        tables = {"query": queries, "point": candidates}
        indices = {
            key: pc.index_in(query_rows[key], tables[key][key].combine_chunks())
            for key in tables
        }
        rows, columns = pa.table(indices).drop_null().columns
        is_excluded[rows.to_numpy(), columns.to_numpy()] = True
    return is_excluded


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, ["query"], [desc("score"), asc("point")], k)


def _empty_results(points: DataFrame) -> DataFrame:
    return points.sparkSession.createDataFrame([], f"{SCORES_SCHEMA}, rank int")
