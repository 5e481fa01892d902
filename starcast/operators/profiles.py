"""Find the top-ranked profiles in a large group without an all-pairs comparison.

A profile is an array of star ratings for the hot keys, with null for missing ratings. There are two
exact searches, whose per-task logic lives in `starcast.operators.profile_search`.

- When members share few hot keys, perfect correlations are common and ties go to the lowest ids.
  `find_perfect_matches` scans members in id order and stops each query once it has enough matches.
- Otherwise `find_top_profiles` partitions the distinct profiles into shards by similarity. A proxy
  searches its nearest shard first, then only shards whose bounding cone may pass the resulting cutoff.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from starcast.operators.cones import Cone
from starcast.operators.joins import repartition_by_keys
from starcast.operators.ordering import add_row_index
from starcast.operators.profile_search import (
    LEADS,
    MATCHES,
    NO_ID,
    ColumnArrays,
    ProfileSearch,
    table_to_columns,
    find_first_perfect_matches,
    columns_to_table,
)
from starcast.operators.similarity import FORWARD, NeighborRule
from starcast.operators.tiling import TILE_COLUMNS, assign_tiles
from starcast.sources.workspace import materialize

# Members or profiles per shard. A tile holds one shard and 1 / SEEKER_BULK as many queries.
SHARD_ROWS = 2**15
SEEKER_BULK = 8

# Cap the shard count, since every shard's cone is broadcast. Past this limit, shards grow instead.
MAX_SHARDS = 2**14

_BAR = ("bar_tier", "bar_id")

_CONES = (
    "shard long, lowest long, highest long, "
    "of_all array<double>, of_any array<double>, axis array<double>, radius double"
)


def find_perfect_matches(
    queries: DataFrame, members: DataFrame, rule: NeighborRule
) -> DataFrame:
    """Return `(a, needs, b, n, weight)` for the top `wanted` members `b` of each resolved query.

    Both inputs have `member` and `profile` columns. Queries also have `needs`, the index of a
    required key, if any. Each query scans its lowest eligible ids, in at most one shard.
    """
    indexed = add_row_index(members.select("member", "profile"), ["member"], "place")
    if rule.direction == FORWARD:
        # Overlap shards by half so that every query has a shard extending well past its own id.
        shard_id = floor(col("place") / (SHARD_ROWS // 2))
        queries = queries.join(
            indexed.select("member", shard_id.alias("shard")), "member"
        )
        shards = indexed.withColumn("shard", explode(array(shard_id, shard_id - 1)))
    else:
        queries = queries.withColumn("shard", lit(0))
        shards = indexed.where(col("place") < SHARD_ROWS).withColumn("shard", lit(0))

    def scan_shard(tile_queries: ColumnArrays, shard: ColumnArrays) -> pa.Table:
        return find_first_perfect_matches(tile_queries, shard, rule)

    return _search_shards(queries, shards, ("member", "member"), scan_shard, MATCHES)


def find_top_profiles(
    proxies: DataFrame, profiles: DataFrame, rule: NeighborRule
) -> DataFrame:
    """Return `(proxy, lowest, last, tier, n, weight)` for each proxy's candidate profiles.

    Both inputs have a `profile` and the `lowest` and `highest` id that it represents. Proxies also
    have `depth`, the number of ranks to read, and `needs`, the index of a required key, if any.
    Rankings are ordered by ascending `tier`, then by id. `last` is the largest id within the cutoff
    for the profile identified by `lowest`.
    """

    def search(queries: DataFrame) -> DataFrame:
        return _search_shards(
            queries,
            shards,
            ("proxy", "lowest"),
            lambda batch, shard: ProfileSearch(batch, rule).leads(shard),
            LEADS,
        )

    num_profiles = profiles.count()
    unbounded = proxies.withColumns(dict.fromkeys(_BAR, lit(NO_ID)))
    if num_profiles <= SHARD_ROWS:
        shards = profiles.withColumn("shard", lit(0))
        candidates = search(unbounded.withColumn("shard", lit(0)))
    else:
        shards = _assign_shards(
            profiles, max(SHARD_ROWS, num_profiles // MAX_SHARDS + 1)
        )
        shard_bounds = _broadcast_shard_bounds(shards)
        routed = materialize(_route_to_nearest_shard(unbounded, shard_bounds, rule))
        candidates = materialize(search(routed))
        cutoffs = (
            _with_ranking_cutoff(candidates)
            .where(isnotnull("end"))
            .select("proxy", "end.*")
        )
        bounded = routed.drop(*_BAR).join(cutoffs.toDF("proxy", *_BAR), "proxy", "left")
        bounded = bounded.withColumns(
            {name: coalesce(name, lit(NO_ID)) for name in _BAR}
        )
        candidates = candidates.union(
            search(materialize(_route_to_other_shards(bounded, shard_bounds, rule)))
        )

    cutoff = F.max("end").over(Window.partitionBy("proxy"))
    tier = col("tier")
    last_id = (
        when(tier > cutoff["tier"], -1)
        .when(tier == cutoff["tier"], cutoff["witness"])
        .otherwise(NO_ID)
    )
    result = _with_ranking_cutoff(candidates).select(
        "proxy", "lowest", last_id.alias("last"), "tier", "n", "weight"
    )
    return result.where(col("lowest") <= col("last"))


def _with_ranking_cutoff(found: DataFrame) -> DataFrame:
    """Add `end`, which holds the tier and witness on each proxy's cutoff row and is null elsewhere."""
    window = Window.partitionBy("proxy").orderBy(
        col("witness") == NO_ID, "tier", "witness"
    )
    is_cutoff = (row_number().over(window) == col("depth")) & (col("witness") < NO_ID)
    return found.withColumn("end", when(is_cutoff, struct("tier", "witness")))


def _search_shards(
    queries: DataFrame,
    shards: DataFrame,
    id_columns: tuple[str, str],
    search_fn: Callable[[ColumnArrays, ColumnArrays], pa.Table],
    schema: Mapping[str, str],
) -> DataFrame:
    """Cogroup queries with their `shard` by tile, and apply `search_fn` with the shard sorted by id."""
    sides = queries.withColumn("bulk", lit(SEEKER_BULK)), shards.withColumn(
        "bulk", lit(1)
    )
    tiled_sides = assign_tiles(*sides, ["shard"], id_columns, SHARD_ROWS, col("bulk"))
    tile_keys = ["shard", *TILE_COLUMNS]
    left, right = (
        repartition_by_keys(df.toDF(*df.columns), *tile_keys).groupBy(*tile_keys)
        for df in tiled_sides
    )

    def search_tile(tile_queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(tile_queries) and len(shard)):
            return columns_to_table(schema)
        return search_fn(
            table_to_columns(tile_queries),
            table_to_columns(shard.sort_by(id_columns[1])),
        )

    return left.cogroup(right).applyInArrow(
        search_tile, ", ".join(map(" ".join, schema.items()))
    )


def _assign_shards(profiles: DataFrame, size: int) -> DataFrame:
    """Add a `shard` column, sorting profiles by which keys they rate, then which they rate highly."""
    midpoint = array_min("profile") / 2 + array_max("profile") / 2
    sort_keys = {
        "keys": transform("profile", isnull),
        "likes": transform("profile", lambda stars: stars > col("middle")),
    }
    with_sort_keys = profiles.withColumn("middle", midpoint).withColumns(sort_keys)
    indexed = add_row_index(with_sort_keys, [*sort_keys, "profile"], "place")
    return indexed.select(*profiles.columns, floor(col("place") / size).alias("shard"))


def _broadcast_shard_bounds(shards: DataFrame) -> Broadcast:
    """Broadcast each shard's cone fields, lowest id and highest id, in shard order."""

    def compute_bounds(shard: pa.Table) -> pa.Table:
        columns = table_to_columns(shard)
        ids = columns["shard"][0], columns["lowest"].min(), columns["highest"].max()
        values = [[value] for value in (*ids, *Cone.around(columns["profile"]))]
        return pa.table(values, ["shard", "lowest", "highest", *Cone._fields])

    rows = sorted(
        shards.groupBy("shard").applyInArrow(compute_bounds, _CONES).collect()
    )
    shard_bounds = [
        ([*map(np.array, row[3:])], row.lowest, row.highest) for row in rows
    ]
    return shards.sparkSession.sparkContext.broadcast(shard_bounds)


def _route_to_nearest_shard(
    proxies: DataFrame, shard_bounds: Broadcast, rule: NeighborRule
) -> DataFrame:
    """Add a `shard` column with the nearest shard to each proxy."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search = ProfileSearch(table_to_columns(pa.table(batch)), rule)
            best_score = np.full(len(batch), -1.0)
            nearest_shard = np.zeros(len(batch), np.int64)
            for shard, (cone, _, _) in enumerate(shard_bounds.value):
                score = search.nearness(search.everyone, Cone(*cone))
                nearest_shard[score > best_score], best_score = shard, np.maximum(
                    best_score, score
                )
            yield _set_shard_column(batch, nearest_shard)

    proxies = proxies.withColumn("shard", lit(None).cast("long"))
    return proxies.mapInArrow(route_batches, proxies.schema.toNullable())


def _route_to_other_shards(
    proxies: DataFrame, shard_bounds: Broadcast, rule: NeighborRule
) -> DataFrame:
    """Replicate each proxy to every other `shard` that may hold a profile within its cutoff."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search = ProfileSearch(table_to_columns(pa.table(batch)), rule)
            nearest_shard = batch["shard"].to_numpy()
            for shard, (cone, *id_range) in enumerate(shard_bounds.value):
                rows = search.hopeful(
                    np.flatnonzero(nearest_shard != shard), Cone(*cone), *id_range
                )
                yield _set_shard_column(batch.take(rows), np.full(len(rows), shard))

    return repartition_by_keys(proxies, "proxy").mapInArrow(
        route_batches, proxies.schema.toNullable()
    )


def _set_shard_column(batch: pa.RecordBatch, shard_ids: np.ndarray) -> pa.RecordBatch:
    return batch.set_column(
        batch.column_names.index("shard"), "shard", pa.array(shard_ids)
    )
