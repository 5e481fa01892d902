"""Exact self-join that finds pairs of users (or businesses) with at least two co-ratings.

The ids being compared are *entities* and the ids they share are *keys*. A plain self-join on the
key would pair up all raters of a popular business, although most of them share no other key and so
cannot correlate. This module uses prefix filtering (Chaudhuri et al., 2006) instead:

1. Each entity's most popular key, its *anchor*, is excluded unless even that key has few ratings.
2. Entities are matched only on their remaining keys. Of two keys that a pair shares, the less
   popular is the anchor of neither entity, so every pair that can correlate matches at least once.
3. A pair can then be missing only one shared key, the less popular of its two anchors. One lookup
   per pair recovers it.

The most popular key is the anchor of all its raters and generates no pairs, however skewed the
data is. Any other key only matches raters who each have an even more popular key. If there are
many of those, their co-ratings are split into tiles of bounded size and spread across the cluster.

Co-ratings far outnumber ratings, so they are shuffled as arrays: each rater of a key receives the
raters that precede it, at a few bytes each. Entities with the same top key are colocated in a
*home* partition. Their arrays for a given key then share a prefix, which shuffle compression
stores only once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    map_from_entries,
    max_by,
    pmod,
    shiftleft,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from starcast.axes import Axis
from starcast.functions.correlation import (
    needs_rescaling,
    moment_aggregates,
    update_moments,
)
from starcast.operators.joins import lookup, get_shuffle_partitions, union_all
from starcast.operators.star_codes import StarCodes
from starcast.operators.tiling import TILE_COLUMNS, TILE_SIDE, assign_tiles
from starcast.sources.workspace import materialize

MIN_OVERLAP = 2

# An entity with more keys, or more popular keys, than these limits is highly active (`is_active`)
# and is handled separately to avoid skew; see `_aggregate_pairs`.
MAX_ORDINARY_KEYS = 10_000
MAX_POPULAR_KEYS = 1000

# Target average co-ratings per task when building the arrays and when aggregating, respectively.
LISTED_PER_TASK = 8_000_000
MEETINGS_PER_TASK = 1_000_000

# A key can be an anchor only if its rating count reaches this fraction of the tile side. An entity
# without such a key gets the sentinel `NO_ANCHOR`, which sorts before every key, and its pairs need
# no lookup.
LEAST_ANCHOR_SHARE = 0.25
NO_ANCHOR = -1

# A key packs a log-scale popularity bucket above its `idx` bits, so larger keys are more popular.
IDX_BITS = 48
GRADES_PER_DOUBLING = 8

# Candidate pair columns: `a` has the less popular `anchor`, and `anchor_x` is its rating for it.
_CANDIDATE = ["a", "b", "anchor", "anchor_x"]

# Join key for looking up the rating that `b` gave the anchor of `a`.
_MISSING_CELL = ["b", "anchor"]

# Fields sent to `b` for each entity that it matches, in addition to that entity's anchor.
_TOLD = ["a", "x", "anchor_x"]


def pair_moments(
    cells: DataFrame,
    axis: Axis,
    focus: DataFrame | None = None,
    tile_side: int = TILE_SIDE,
    min_overlap: int = MIN_OVERLAP,
) -> DataFrame:
    """Return `a`, `b`, `via` and the `moment_aggregates` of each pair sharing two or more keys.

    `cells` comes from a `RatingMatrix`. `a` and `b` are indices on `axis`, in either order, and
    `via` is the index of one key that they share.

    If given, `focus` holds distinct indices in an `idx` column, and only pairs that include one of
    them are generated. A `min_overlap` of 1 also keeps pairs whose only shared key is the anchor of
    neither entity.
    """
    entries = _cells_to_entries(cells, axis)
    matches, rescale = _build_co_ratings(entries, focus, tile_side)
    via = (F.max("key") % 2**IDX_BITS).alias("via")
    popular_entries = entries.where(_is_popular(col("key"), tile_side))
    candidates = _aggregate_pairs(
        matches, popular_entries, [via, *moment_aggregates("x", "y", rescale)]
    )
    updated_moments = update_moments(col("anchor_x"), col("anchor_y"), rescale)
    pairs = candidates.withColumns(updated_moments).select(
        "a", "b", "via", *updated_moments
    )
    return pairs.where(col("n") >= min_overlap)


def co_ratings(cells: DataFrame, axis: Axis, tile_side: int = TILE_SIDE) -> DataFrame:
    """Return one row per shared key for each pair `a < b` that shares two or more keys.

    The key is in the other axis's `idx` column, and the ratings are `stars_a` and `stars_b`.
    """
    entries = _cells_to_entries(cells, axis)
    matches, _ = _build_co_ratings(entries, None, tile_side)
    colocated = _co_ratings_colocated(matches.where(~col("b_is_active")))
    popular_entries = entries.where(_is_popular(col("key"), tile_side))
    combined = colocated.unionByName(
        _co_ratings_by_join(matches.where("b_is_active"), popular_entries)
    )
    is_ordered = col("a") < col("b")
    return combined.select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        (col("key") % 2**IDX_BITS).alias(axis.other.idx),
        _choose_column(is_ordered, "x", "y").alias("stars_a"),
        _choose_column(is_ordered, "y", "x").alias("stars_b"),
    )


def _co_ratings_colocated(matches: DataFrame) -> DataFrame:
    """Return `(a, b, key, x, y)` for pairs with enough overlap, from matches colocated by pair."""
    pair_window = Window.partitionBy("home", "b", "a")
    pair_stats = {
        "count": count("*").over(pair_window),
        "lowest": F.min("key").over(pair_window),
    }
    valid_matches = matches.withColumns(pair_stats).where(_has_min_overlap())

    anchor_aliases = zip(("anchor", "anchor_x", "anchor_y"), ("key", "x", "y"))
    anchor_row = struct(*[col(column).alias(name) for column, name in anchor_aliases])
    match_row = struct("key", "x", "y")
    emit_anchor = isnotnull("anchor_y") & (col("key") == col("lowest"))
    output_rows = when(emit_anchor, array(match_row, anchor_row)).otherwise(
        array(match_row)
    )
    return valid_matches.select("a", "b", inline(output_rows))


def _co_ratings_by_join(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Join-based `_co_ratings_colocated`, for pairs that may have too many matches for one task."""
    pairs = materialize(
        _aggregate_pairs(matches, entries, [count("*").alias("count")])
        .where(_has_min_overlap())
        .select("a", "b", "anchor", "anchor_x", "anchor_y")
        .toDF("a", "b", "key", "x", "y")
    )
    valid_matches = lookup(
        matches.select(*pairs.columns), pairs, ["a", "b"], "left_semi"
    )
    return valid_matches.unionByName(pairs.where(isnotnull("y")))


def _has_min_overlap() -> Column:
    return isnotnull("anchor_y") | (col("count") >= MIN_OVERLAP)


def _cells_to_entries(cells: DataFrame, axis: Axis) -> DataFrame:
    """Convert cells to `(entity, key, stars)`.

    Any key ordering gives correct results; ordering by popularity is an optimization.
    """
    popularity_bucket = floor(log2(axis.other.n) * GRADES_PER_DOUBLING)
    key = shiftleft(popularity_bucket, IDX_BITS) + col(axis.other.idx)
    return cells.select(col(axis.idx).alias("entity"), key.alias("key"), "stars")


def _key_size_bound(key: Column) -> Column:
    """Return a close upper bound on a key's rating count, capped at 2**31."""
    exponent = (shiftright(key, IDX_BITS) + 1) / GRADES_PER_DOUBLING
    return ceil(F.pow(lit(2), least(exponent, lit(31))))


def _is_popular(key: Column, tile_side: int) -> Column:
    """Return whether a key has enough ratings to be an anchor."""
    min_bucket = math.floor(
        math.log2(tile_side * LEAST_ANCHOR_SHARE) * GRADES_PER_DOUBLING
    )
    return shiftright(key, IDX_BITS) >= min_bucket


def _select_anchors(
    entries: DataFrame, focus: DataFrame | None, tile_side: int
) -> DataFrame:
    """Return each entity's `anchor`, `anchor_stars`, `home`, `is_active` and `in_focus`.

    `home` is a partition key: the entity's most popular key that fits in a tile. It is salted if
    that key's raters, assuming they resemble this entity, would overload a single task.
    """
    key = col("key")
    has_anchor = _is_popular(F.max(key), tile_side)
    home_key = coalesce(F.max(when(_key_size_bound(key) <= tile_side, key)), F.min(key))
    estimated_matches = F.sum(_key_size_bound(key)) - when(
        has_anchor, _key_size_bound(F.max(key))
    ).otherwise(0)
    num_salts = (
        floor(estimated_matches / MEETINGS_PER_TASK * _key_size_bound(home_key)) + 1
    )
    num_popular_keys = count_if(_is_popular(key, tile_side))
    anchors = entries.groupBy("entity").agg(
        when(has_anchor, F.max(key)).otherwise(NO_ANCHOR).alias("anchor"),
        when(has_anchor, max_by("stars", key)).alias("anchor_stars"),
        (home_key + pmod(xxhash64("entity"), num_salts)).alias("home"),
        (
            (count("*") > MAX_ORDINARY_KEYS) | (num_popular_keys > MAX_POPULAR_KEYS)
        ).alias("is_active"),
    )
    if focus is None:
        return anchors.withColumn("in_focus", lit(True))
    focus_flags = focus.select(col("idx").alias("entity"), lit(True).alias("in_focus"))
    return anchors.join(focus_flags, "entity", "left").fillna({"in_focus": False})


def _build_co_ratings(
    entries: DataFrame, focus: DataFrame | None, tile_side: int
) -> tuple[DataFrame, bool]:
    """Return one row per `_CANDIDATE` pair and shared non-anchor `key`, with ratings `x` and `y`.

    Unless `b_is_active`, the rows are partitioned by the `home` of `b` and include the rating for
    their `_MISSING_CELL` as `anchor_y`. Also returns whether any entity that can be matched has
    ratings extreme enough to need rescaling.
    """
    anchors = _select_anchors(entries, focus, tile_side)
    with_anchors = materialize(
        lookup(entries, anchors, ["entity"], "left"), compression="zstd"
    )
    non_anchor_entries = with_anchors.where(col("key") != col("anchor"))
    codes = StarCodes.of(with_anchors)
    focus_count = count_if("in_focus")
    key_stats = non_anchor_entries.groupBy("key").agg(
        count_if("is_active").alias("active"),
        count_if(needs_rescaling("stars") | needs_rescaling("anchor_stars")).alias(
            "extreme"
        ),
        count_if(col("entity").try_cast("int").isNull()).alias("wide"),
        count_if(~codes.fit_beside("entity")).alias("unfit"),
        (focus_count * (count("*") - (focus_count + 1) / 2)).alias("size"),
        (_key_size_bound(col("key")) > tile_side).cast("int").alias("large"),
    )
    (
        num_active,
        num_extreme,
        num_long_ids,
        num_unpackable,
        num_matches,
        num_large_keys,
    ) = (
        key_stats.drop("key").groupBy().sum().first()
    )
    if not num_active:
        # A literal lets Spark prune the second branch of `_aggregate_pairs` from the plan.
        non_anchor_entries = non_anchor_entries.withColumn("is_active", lit(False))

    entity = col("entity").cast("long" if num_long_ids else "int")
    payload = [entity, codes.encode("stars"), codes.encode("anchor_stars")]
    is_packed = codes.values is not None and not num_unpackable
    payload_cols = dict(zip(_TOLD, [codes.pack(*payload)] if is_packed else payload))
    tiles = _assign_entry_tiles(
        non_anchor_entries, tile_side, bool(num_large_keys)
    ).withColumns(payload_cols)
    num_partitions = max(
        math.ceil((num_matches or 0) / LISTED_PER_TASK), get_shuffle_partitions(tiles)
    )
    # Spark drops constants from window keys but not from shuffle keys, so including constant tile
    # columns would cause a second shuffle.
    tile_keys = ["key", *TILE_COLUMNS] if num_large_keys else ["key"]
    match_lists = _lists(
        tiles.repartition(num_partitions, *tile_keys),
        tile_keys,
        [*payload_cols, "anchor"],
        focus is not None,
    )

    def decode_payload(prefix: str) -> list[Column]:
        fields = [col(f"{prefix}{name}") for name in payload_cols]
        entity_idx, *encoded_stars = codes.unpack(*fields) if is_packed else fields
        return [entity_idx.cast("long"), *map(codes.decode, encoded_stars)]

    def explode_matches(
        rows: DataFrame, is_active: bool, anchor_y: Column
    ) -> DataFrame:
        # Spark prunes an empty branch below `explode`, but not below `inline`.
        return rows.withColumn(
            "met", explode(arrays_zip(*payload_cols, "anchor"))
        ).select(
            *[
                column.alias(name)
                for name, column in zip(_TOLD, decode_payload("met."))
            ],
            *["b", "home", "key", "y", "met.anchor"],
            anchor_y.alias("anchor_y"),
            lit(is_active).alias("b_is_active"),
        )

    b, y, _ = decode_payload("own.")
    match_lists = match_lists.withColumns({"b": b, "y": y}).drop("own")
    popular_entries = with_anchors.where(
        _is_popular(col("key"), tile_side) & ~col("is_active")
    )
    colocated = _route_to_home_partitions(
        match_lists.where(~col("is_active")), popular_entries, num_matches or 0
    )
    # `b_is_active` is a literal in each branch, so filtering on it leaves a single branch whose
    # partitioning Spark knows.
    regular_matches = explode_matches(
        colocated, False, try_element_at("popular", "met.anchor")
    )
    matches = regular_matches.unionByName(
        explode_matches(match_lists.where("is_active"), True, lit(None))
    )
    return matches, bool(num_extreme)


def _assign_entry_tiles(
    entries: DataFrame, tile_side: int, has_large_keys: bool
) -> DataFrame:
    """Add `TILE_COLUMNS` and side flags. Entries `on_left` are in focus and match `on_right`."""
    is_large = _key_size_bound(col("key")) > tile_side
    side_flags = {"on_left": col("in_focus"), "on_right": lit(True)}
    parts = [
        entries.where(~is_large).withColumns(
            dict.fromkeys(TILE_COLUMNS, lit(0)) | side_flags
        )
    ]
    if has_large_keys:
        large_entries = entries.where(is_large)
        tiled_sides = assign_tiles(
            large_entries.where("in_focus"),
            large_entries,
            ["key"],
            ("entity",) * 2,
            tile_side,
        )
        for current_side, rows in zip(side_flags, tiled_sides):
            parts.append(
                rows.withColumns(
                    {side: lit(side == current_side) for side in side_flags}
                )
            )
    return union_all(parts)


def _lists(
    tiles: DataFrame, tile_keys: list[str], columns: list[str], has_focus: bool
) -> DataFrame:
    """Return each entry's `columns` as `own`, plus arrays of them for its earlier matches in a tile.

    Any sort order that starts with the anchor is correct. This one puts the many entities whose
    home is the current key last, so the few from other home partitions get the short arrays.
    """
    order_by = "anchor", desc("is_active"), desc("home"), "a", "on_right"
    preceding = (
        Window.partitionBy(*tile_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def collect_matches(column: str) -> Column:
        left, right = (
            collect_list(when(col(side), col(column))).over(preceding)
            for side in ("on_left", "on_right")
        )
        matched = when(col("on_left"), right)
        return (matched.when(~col("in_focus"), left) if has_focus else matched).alias(
            column
        )

    entry_cols = struct(*columns).alias("own"), "home", "is_active", "key"
    return tiles.select(*entry_cols, *map(collect_matches, columns)).where(
        F.size("a") > 0
    )


def _route_to_home_partitions(
    match_lists: DataFrame, popular_entries: DataFrame, size: float
) -> DataFrame:
    """Repartition match lists by `home` and add the popular entries of each `b` as a map.

    `size` is the total number of matches, which determines the partition count.
    """
    cells = popular_entries.select("home", "entity", "key", "stars").toDF(
        "home", "b", "key", "y"
    )
    combined = match_lists.drop("is_active").unionByName(
        cells, allowMissingColumns=True
    )
    if size > MEETINGS_PER_TASK:
        num_partitions = max(
            math.ceil(size / MEETINGS_PER_TASK), get_shuffle_partitions(match_lists)
        )
        combined = combined.repartition(num_partitions, "home")
    else:
        combined = combined.repartition("home")
    map_entries = collect_list(when(isnull("a"), struct("key", "y")))
    return combined.withColumn(
        "popular", map_from_entries(map_entries.over(Window.partitionBy("home", "b")))
    )


def _aggregate_pairs(
    matches: DataFrame, entries: DataFrame, aggregates: list[Column]
) -> DataFrame:
    """Aggregate matches per pair and add `anchor_y`, the rating of `b` for the anchor, if any.

    The matches of a regular `b` are already in its home partition and include that rating, so no
    shuffle is needed. Colocating a highly active `b` would overload its task, so its matches are
    partially aggregated where they are generated and the rating comes from a skew-tolerant join.
    """
    regular_groups = matches.where(~col("b_is_active")).groupBy(
        "home", *_CANDIDATE, "anchor_y"
    )
    active_pairs = matches.where("b_is_active").groupBy(*_CANDIDATE).agg(*aggregates)
    active_with_anchor = lookup(
        active_pairs, entries.toDF(*_MISSING_CELL, "anchor_y"), _MISSING_CELL, "left"
    )
    return regular_groups.agg(*aggregates).drop("home").unionByName(active_with_anchor)


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return when(condition, col(if_true)).otherwise(col(if_false))
