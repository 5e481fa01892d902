"""Exact nearest neighbour search for data with multiple hot keys.

A single hot business adds no cost (see `overlap`). However, all users who rated the same *two* are
correlated, and scoring every pair in such a group is quadratic even though each user needs only `k`
neighbours. Pairs are therefore split into two classes:

- *Regular pairs* (`acquaintances`) share at least one non-hot key. They are few, so all are scored.
- *Hot-only pairs* (`strangers`) share only hot keys. Their weight is determined by their
  *profiles*, the vectors of their ratings for the hot keys. Each member needs only the top of its
  ranking of the group: `k` positions, plus one for itself and one for each of its regular pairs,
  whose true weight differs. If perfect matches with low ids fill those positions, the member is
  resolved. Otherwise the distinct profiles are searched, and only the top ones are expanded into a
  ranking of members. See `profiles` for both searches.

As in `overlap`, the ids being compared are called entities, and the ids they share are called keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from starcast.axes import Axis, select_axis
from starcast.functions.correlation import (
    needs_rescaling,
    empty_moments,
    update_moments,
)
from starcast.operators.joins import lookup, union_all
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import add_running_total
from starcast.operators.overlap import MIN_OVERLAP, pair_moments
from starcast.operators.profile_search import ANY_KEY
from starcast.operators.profiles import find_top_profiles, find_perfect_matches
from starcast.operators.similarity import (
    FORWARD,
    NeighborRule,
    pair_weights,
    weights_from_moments,
)
from starcast.operators.tiling import tiled_join
from starcast.sources.workspace import materialize

# A key is hot if its rating count is at least MIN_HOT_RATINGS and the square of that count is at
# least HOT_SQUARE_RATIO times the total number of ratings.
MIN_HOT_RATINGS = 1000
HOT_SQUARE_RATIO = 50

# Maximum profile length. Additional hot keys are treated as regular keys, which is exact but slower.
MAX_HOT_KEYS = 256

# Bin size, in ranking positions, for the range join that fetches each member's slice of a ranking.
PAGE = 64


def candidate_pair_weights(
    matrix: RatingMatrix,
    axis: Axis,
    *rules: NeighborRule,
    focus: DataFrame | None = None,
    both_ends: bool = False,
) -> DataFrame:
    """Return a subset of `pair_weights` that includes every neighbour selected by any of the rules.

    If `focus` is given (distinct indices in an `idx` column), the guarantee covers only those ids.
    With `both_ends`, it also covers all other ids, with their candidates restricted to `focus`.
    """
    hot_group = HotKeyGroup.find(matrix, axis, focus)
    if hot_group is None:
        return pair_weights(matrix, axis, focus)

    all_queries = hot_group.members.select("member", lit(ANY_KEY).alias("needs"))
    searches = [(all_queries, None)]
    if focus is not None:
        focus = focus.toDF("member")
        searches = [(all_queries.join(focus, "member", "left_semi"), None)]
        if both_ends:
            searches.append((all_queries.join(focus, "member", "left_anti"), focus))
    top_pairs = union_all(
        hot_group.leading_strangers(queries, rule, candidate_ids)
        for rule in rules
        for queries, candidate_ids in searches
    )
    pair_key = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    hot_only_pairs = top_pairs.select(*pair_key, "n", "weight").dropDuplicates(
        ["a", "b"]
    )
    return hot_group.acquaintances.unionByName(hot_only_pairs)


@dataclass(frozen=True)
class HotKeyGroup:
    """The `hot` keys, regular pair weights (`acquaintances`), and entities with multiple hot keys.

    `members` holds those entities as `(member, profile, spare)`, excluding constant profiles.
    `spare` is an upper bound on the positions a member must skip in a ranking of the group.
    """

    hot: Sequence[int]
    acquaintances: DataFrame
    members: DataFrame
    has_extremes: bool

    @classmethod
    def find(
        cls, matrix: RatingMatrix, axis: Axis, focus: DataFrame | None = None
    ) -> Self | None:
        """Build the group for an axis, or return None if there are too few hot keys."""
        hot_keys = _find_hot_keys(matrix, axis.other)
        if len(hot_keys) < MIN_OVERLAP:
            return None

        key = col(axis.other.idx)
        cells = matrix.cells.select(axis.idx, key, axis.other.n, "stars")
        stars_by_key = map_from_entries(collect_list(struct(key, "stars"))).alias(
            "stars"
        )
        profile = transform(
            lit(hot_keys), lambda idx: try_element_at("stars", idx.cast("long"))
        )
        profiles = (
            cells.where(key.isin(hot_keys))
            .groupBy(axis.idx)
            .agg(stars_by_key)
            .select(axis.idx, profile)
        )
        profiles = materialize(profiles.toDF("member", "profile"))

        # Replace the hot keys with one placeholder key that has maximal popularity and null stars.
        # It becomes the anchor of every entity that has it, so those entities are paired on every
        # regular key, and it does not contribute to any moment.
        placeholder_cells = profiles.select(
            "member", lit(hot_keys[0]), lit(2**62), lit(None)
        )
        regular_cells = cells.where(~key.isin(hot_keys)).union(placeholder_cells)
        moments = pair_moments(regular_cells, axis, focus, min_overlap=1)
        has_extremes = not cells.where(needs_rescaling("stars")).isEmpty()
        regular_pairs = materialize(
            weights_from_moments(_add_hot_key_moments(moments, profiles, has_extremes))
        )
        return cls(
            hot_keys,
            regular_pairs,
            materialize(_build_members(profiles, regular_pairs)),
            has_extremes,
        )

    def leading_strangers(
        self,
        queries: DataFrame,
        rule: NeighborRule,
        candidate_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Return `(a, needs, b, n, weight)` with at least the top `k` hot-only matches per query.

        `queries` has distinct `(member, needs)` rows. `needs` is either `ANY_KEY` or the position
        in `hot` of a key that each match `b` must have. `candidate_ids` optionally restricts which
        members are eligible as matches.
        """
        candidates = self.members
        if candidate_ids is not None:
            candidates = materialize(
                candidates.join(candidate_ids, "member", "left_semi")
            )
        query_cols = {
            "needs": col("needs").cast("long"),
            "wanted": col("spare") - 1 + rule.k,
        }
        queries = materialize(
            queries.join(self.members, "member").withColumns(query_cols)
        )

        matches = materialize(find_perfect_matches(queries, candidates, rule))
        resolved = matches.select("a", "needs").toDF("member", "needs")
        unresolved = materialize(queries.join(resolved, resolved.columns, "left_anti"))
        if not unresolved.isEmpty():
            matches = matches.unionByName(
                _top_k_by_profile(unresolved, candidates, len(self.hot), rule)
            )
        return self._without_acquaintances(matches)

    def weigh_strangers(self, pairs: DataFrame) -> DataFrame:
        """Return the hot-only `(a, b)` pairs that share at least two keys, with `n` and `weight`."""
        hot_only_pairs = self._without_acquaintances(pairs).withColumns(empty_moments())
        moments = _add_hot_key_moments(
            hot_only_pairs, self.members.drop("spare"), self.has_extremes
        )
        return weights_from_moments(moments, *pairs.columns)

    def _without_acquaintances(self, pairs: DataFrame) -> DataFrame:
        join_keys = {"_low": least("a", "b"), "_high": greatest("a", "b")}
        regular_pairs = self.acquaintances.select("a", "b").toDF(*join_keys)
        non_self_pairs = pairs.where(col("a") != col("b")).withColumns(join_keys)
        return non_self_pairs.join(regular_pairs, list(join_keys), "left_anti").drop(
            *join_keys
        )


def _find_hot_keys(matrix: RatingMatrix, axis: Axis) -> list[int]:
    frequent_keys = select_axis(matrix.index, axis, "idx", "n").where(
        col(axis.n) >= MIN_HOT_RATINGS
    )
    top_keys = (
        frequent_keys.orderBy(desc(axis.n), axis.idx).limit(MAX_HOT_KEYS).collect()
    )
    if len(top_keys) < MIN_OVERLAP:
        return []
    threshold = math.sqrt(HOT_SQUARE_RATIO * matrix.cells.count())
    return [idx for idx, n in top_keys if n >= threshold]


def _add_hot_key_moments(
    moments: DataFrame, profiles: DataFrame, rescaled: bool
) -> DataFrame:
    """Update each pair's moments with its shared hot keys, and drop pairs below `MIN_OVERLAP`."""

    def accumulate(acc: Column, stars: Column) -> Column:
        updated_cols = update_moments(
            stars["of_a"], stars["of_b"], rescaled, acc.getField
        )
        updated_acc = struct(
            *[column.alias(name) for name, column in updated_cols.items()]
        )
        return when(isnotnull(stars["of_a"] + stars["of_b"]), updated_acc).otherwise(
            acc
        )

    passthrough_cols = moments.drop(*empty_moments()).columns
    for side in ("a", "b"):
        moments = lookup(moments, profiles.toDF(side, f"of_{side}"), [side], "left")
    initial = struct(*empty_moments())
    final = coalesce(
        aggregate(arrays_zip("of_a", "of_b"), initial, accumulate), initial
    )
    return moments.select(*passthrough_cols, inline(array(final))).where(
        col("n") >= MIN_OVERLAP
    )


def _build_members(profiles: DataFrame, regular_pairs: DataFrame) -> DataFrame:
    non_constant = profiles.where(array_min("profile") < array_max("profile"))
    # A regular pair can appear in a ranking only if it shares a regular key and two hot keys.
    rankable_pairs = regular_pairs.where(col("n") > MIN_OVERLAP)
    pair_counts = (
        rankable_pairs.select(explode(array("a", "b")).alias("member"))
        .groupBy("member")
        .count()
    )
    spare = (coalesce("count", lit(0)) + 1).alias("spare")
    return non_constant.join(pair_counts, "member", "left").select(
        "member", "profile", spare
    )


def _top_k_by_profile(
    queries: DataFrame, members: DataFrame, num_hot_keys: int, rule: NeighborRule
) -> DataFrame:
    """Return each query's top matches. Queries with equal `(profile, needs)` share one proxy."""
    proxies = queries.groupBy("profile", "needs").agg(
        (F.min("member") * (num_hot_keys + 1) + col("needs")).alias("proxy"),
        F.min("member").alias("lowest"),
        F.max("member").alias("highest"),
        (F.max("spare") + rule.k).alias("depth"),
    )
    proxies = materialize(proxies)
    queries_with_proxy = lookup(queries, proxies, ["profile", "needs"])
    rankings = materialize(_build_rankings(proxies, members, rule))
    return _top_k_from_rankings(
        rankings, queries_with_proxy.select("member", "needs", "proxy", "spare"), rule
    )


def _build_rankings(
    proxies: DataFrame, members: DataFrame, rule: NeighborRule
) -> DataFrame:
    """Expand each proxy's top profiles into their members `b`, as `(proxy, tier, b, n, weight)`."""
    id_bounds = F.min("member").alias("lowest"), F.max("member").alias("highest")
    distinct_profiles = materialize(members.groupBy("profile").agg(*id_bounds))
    top_profiles = materialize(find_top_profiles(proxies, distinct_profiles, rule))
    profile_members = lookup(members, distinct_profiles, ["profile"]).select(
        "lowest", col("member").alias("b")
    )
    expanded = tiled_join(top_profiles, profile_members, ["lowest"], ("proxy", "b"))
    return expanded.where(col("b") <= col("last")).select(
        "proxy", "tier", "b", "n", "weight"
    )


def _top_k_from_rankings(
    entries: DataFrame, queries: DataFrame, rule: NeighborRule
) -> DataFrame:
    """Return `(a, needs, b, n, weight)` for each query's first `k + spare` eligible ranking entries.

    A ranking is a sequence of *tiers* of equal weight, each sorted by id. Every query inserts a
    cursor row into every tier: at the start, or after its own id if only greater ids are eligible.
    Sorting entries and cursors together gives each cursor the offset (`place`) to read after.
    """
    tier_keys = ["proxy", "tier"]
    start_after = col("member") if rule.direction == FORWARD else lit(-1)
    cursors = lookup(
        queries, entries.select(*tier_keys).distinct(), ["proxy"]
    ).withColumn("b", start_after)

    combined = entries.unionByName(cursors, allowMissingColumns=True)
    with_offsets, _ = add_running_total(
        combined, [*tier_keys, "b", "member"], isnull("member").cast("int"), "place"
    )
    entries = with_offsets.where(isnull("member"))
    cursors = with_offsets.where(isnotnull("member"))

    tier_ends = entries.groupBy(*tier_keys).agg(F.max("place").alias("end"))
    tier_window = Window.partitionBy("member", "needs").orderBy("tier")
    preceding_tiers = tier_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_count = coalesce(
        F.sum(col("end") - col("place")).over(preceding_tiers), lit(0)
    )
    ranges = lookup(cursors, tier_ends, tier_keys).select(
        col("member").alias("a"),
        "needs",
        (col("place") + 1).alias("first"),
        least("end", col("place") + rule.k + col("spare") - preceding_count).alias(
            "last"
        ),
    )
    matches = _range_join(ranges, entries.select("place", "b", "n", "weight"))
    return matches.select("a", "needs", "b", "n", "weight")


def _range_join(ranges: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each range to the entries whose `place` is between `first` and `last`, inclusive."""
    first_page, last_page, page = (
        floor(col(name) / PAGE) for name in ("first", "last", "place")
    )
    valid_ranges = ranges.where(col("first") <= col("last"))
    valid_ranges = valid_ranges.withColumn(
        "page", explode(sequence(first_page, last_page))
    )
    joined = lookup(valid_ranges, entries.withColumn("page", page), ["page"])
    return joined.where(col("place").between(col("first"), col("last")))
