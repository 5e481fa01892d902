"""Exact nearest-neighbour searches over the profiles of one tile, run within a single task.

Candidates are ranked by ascending `tier` (the weight times -1e9, rounded) and then by id. Both
searches use bounds on this sort order to prune candidates that cannot rank high enough.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from starcast.operators.cones import (
    Cone,
    ConeTree,
    correlations,
    to_unit_vectors,
    pair_ceilings,
)
from starcast.operators.similarity import FORWARD, NeighborRule

ANY_KEY = -1

# Sentinel greater than any id or tier.
NO_ID = 2**62

# Maximum number of ratings per side expanded in one comparison batch.
STEP_STARS = 2**17

# Chunk size of the id-ordered scan, and the size of the subtree used to seed the initial cutoff.
FIRST_STRETCH = 64

# If more than this fraction of pairs survives cone pruning, fall back to per-pair bounds.
USELESS_SHARE = 0.75

_WEIGHED = {"n": "long", "weight": "double"}
MATCHES = dict.fromkeys(["a", "needs", "b"], "long") | _WEIGHED
LEADS = (
    dict.fromkeys(["proxy", "depth", "lowest", "witness", "tier"], "long") | _WEIGHED
)

ColumnArrays = Mapping[str, np.ndarray]


def table_to_columns(table: pa.Table) -> ColumnArrays:
    """Convert a non-empty Arrow table to NumPy arrays, with `profile` as a 2-D matrix."""
    scalar_columns = {
        name: table[name].to_numpy() for name in table.column_names if name != "profile"
    }
    stars = table["profile"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return scalar_columns | {"profile": stars.reshape(len(table), -1)}


def columns_to_table(schema: Mapping[str, str], *parts: ColumnArrays) -> pa.Table:
    """Concatenate `parts` into an Arrow table with the columns listed in `schema`."""
    empty = {
        name: np.empty(0, "f8" if dtype == "double" else "i8")
        for name, dtype in schema.items()
    }
    return pa.table(_concat_columns([empty, *parts]))


def find_first_perfect_matches(
    queries: ColumnArrays, members: ColumnArrays, rule: NeighborRule
) -> pa.Table:
    """Return `MATCHES` rows for queries that find `wanted` matches at their best possible weight.

    `members` must be sorted by id, so no later member can rank higher and a query can stop once it
    has enough matches. The whole scan exits early if matches are too rare to resolve a typical query.
    """
    key_counts = np.count_nonzero(~np.isnan(queries["profile"]), axis=1)
    best_tier = _compute_tiers(1.0, key_counts, rule)
    remaining = queries["wanted"].copy()
    after_id = (
        queries["member"] if rule.direction == FORWARD else np.full(len(key_counts), -1)
    )
    matches = []
    num_compared = 0
    num_members = len(members["member"])
    for chunk in np.array_split(
        np.arange(num_members), max(num_members // FIRST_STRETCH, 1)
    ):
        active_rows = np.flatnonzero(
            (remaining > 0) & (after_id < members["member"][chunk[-1]])
        )
        for pairs in _compare_profiles(queries, active_rows, members, chunk, rule):
            a = queries["member"][pairs["row"]]
            b = members["member"][pairs["column"]]
            is_match = (
                (pairs["tier"] == best_tier[pairs["row"]])
                & (b > after_id[pairs["row"]])
                & (a != b)
            )
            pairs = _rows(
                pairs | {"a": a, "needs": queries["needs"][pairs["row"]], "b": b},
                is_match,
            )
            matches.append(
                _rows(
                    pairs, _positions_in_group(pairs["row"]) < remaining[pairs["row"]]
                )
            )
            np.subtract.at(remaining, matches[-1]["row"], 1)
        num_compared += len(active_rows) * len(chunk)
        match_rate = ((queries["wanted"] - remaining).sum() + rule.k) / max(
            num_compared, 1
        )
        if match_rate * num_members < rule.k:
            break
    return columns_to_table(
        MATCHES, *[_rows(pairs, remaining[pairs["row"]] == 0) for pairs in matches]
    )


class ProfileSearch:
    """Branch-and-bound search for the top-ranked profiles of each proxy.

    Proxies and profiles carry the `lowest` and `highest` id that they represent. A profile's
    `witness` is one of its ids that is an eligible neighbour of every id the proxy represents. A
    ranking is never read past the witness at the proxy's `depth`, so that witness's tier and id
    form the proxy's pruning cutoff (`bar_tier`, `bar_id`).
    """

    def __init__(self, proxies: ColumnArrays, rule: NeighborRule) -> None:
        self._own, self._rule = proxies, rule
        is_rated = ~np.isnan(proxies["profile"])
        self._rated = is_rated.astype(float)
        self._pointing = to_unit_vectors(proxies["profile"], is_rated)
        self._bar_tier = proxies["bar_tier"].copy()
        self._bar_id = proxies["bar_id"].copy()
        self._found: list[ColumnArrays] = []
        self._patience = len(is_rated)
        self._offered = len(is_rated) * FIRST_STRETCH
        self._let_through = 0
        self.everyone = np.arange(len(is_rated))

    def nearness(self, rows: np.ndarray, cone: Cone) -> np.ndarray:
        """Return an upper bound on each given proxy's correlation with the cone's axis."""
        return cone._replace(radius=0.0).ceiling(
            self._rated[rows], self._pointing[rows]
        )

    def hopeful(
        self, rows: np.ndarray, cone: Cone, lowest: int, highest: int
    ) -> np.ndarray:
        """Return the proxies whose cutoff a group with this cone and id range could pass."""
        overlap = self._rated[rows] @ cone.of_any
        required_key = self._own["needs"][rows]
        tier = _compute_tiers(
            cone.ceiling(self._rated[rows], self._pointing[rows]), overlap, self._rule
        )
        can_match = (overlap >= self._rule.min_overlap) & self._clears(
            rows, tier, lowest
        )
        can_match &= (required_key == ANY_KEY) | (cone.of_any[required_key] > 0)
        if self._rule.direction == FORWARD:
            can_match &= highest > self._own["lowest"][rows]
        return rows[can_match]

    def leads(self, profiles: ColumnArrays) -> pa.Table:
        """Return `LEADS` rows within cutoffs based on `profiles` alone; may include extra candidates."""
        tree = ConeTree.grow(profiles["profile"], np.arange(len(profiles["profile"])))
        self._scout(tree, np.flatnonzero(self._bar_tier == NO_ID), profiles)
        self._raise_bars()
        self._found.clear()
        self._descend(tree, self.everyone, profiles)
        self._raise_bars()
        proxy_columns = {name: self._own[name] for name in ("proxy", "depth")}
        return columns_to_table(
            LEADS,
            *[pairs | _rows(proxy_columns, pairs["row"]) for pairs in self._found]
        )

    def _scout(self, tree: ConeTree, rows: np.ndarray, profiles: ColumnArrays) -> None:
        """Score one small subtree near each proxy so that the search starts with a tight cutoff."""
        if len(tree.rows) <= FIRST_STRETCH:
            self._meet(rows, profiles, tree.rows)
        elif len(rows):
            nearest_child = np.argmax(
                [self.nearness(rows, child.cone) for child in tree.children], axis=0
            )
            for child_index, child in enumerate(tree.children):
                self._scout(child, rows[nearest_child == child_index], profiles)

    def _descend(
        self, tree: ConeTree, rows: np.ndarray, profiles: ColumnArrays
    ) -> None:
        id_range = (
            profiles["lowest"][tree.rows].min(),
            profiles["highest"][tree.rows].max(),
        )
        active_rows = self.hopeful(rows, tree.cone, *id_range)
        self._offered += (len(rows) - len(active_rows)) * len(tree.rows)
        if not len(active_rows):
            return
        if (
            len(tree.rows) <= FIRST_STRETCH
            and self._let_through > USELESS_SHARE * self._offered
        ):
            self._screen(active_rows, profiles, tree.rows)
        elif tree.children:
            for child in tree.children:
                self._descend(child, active_rows, profiles)
        else:
            self._meet(active_rows, profiles, tree.rows)
            self._offered += len(active_rows) * len(tree.rows)
            self._let_through += len(active_rows) * len(tree.rows)

    def _screen(
        self, rows: np.ndarray, profiles: ColumnArrays, columns: np.ndarray
    ) -> None:
        stars = profiles["profile"][columns]
        lowest = profiles["lowest"][columns]
        n, upper_bounds = pair_ceilings(self._rated[rows], self._pointing[rows], stars)
        can_match = self._clears(
            rows[:, None], _compute_tiers(upper_bounds, n, self._rule), lowest
        )
        for chunk in np.array_split(np.arange(len(columns)), min(len(columns), 8)):
            self._meet(rows[can_match[:, chunk].any(axis=1)], profiles, columns[chunk])

    def _meet(
        self, rows: np.ndarray, profiles: ColumnArrays, columns: np.ndarray
    ) -> None:
        for pairs in _compare_profiles(self._own, rows, profiles, columns, self._rule):
            lowest, highest = (
                profiles[bound][pairs["column"]] for bound in ("lowest", "highest")
            )
            witness = lowest
            is_candidate = self._clears(pairs["row"], pairs["tier"], lowest)
            if self._rule.direction == FORWARD:
                is_candidate &= highest > self._own["lowest"][pairs["row"]]
                proxy_max_id = self._own["highest"][pairs["row"]]
                witness = np.select(
                    [lowest > proxy_max_id, highest > proxy_max_id],
                    [lowest, highest],
                    NO_ID,
                )
            self._found.append(
                _rows(pairs | {"lowest": lowest, "witness": witness}, is_candidate)
            )
            self._patience -= is_candidate.sum()
            if self._patience < 0:
                self._raise_bars()

    def _clears(
        self, rows: np.ndarray, tier: np.ndarray, lowest: np.ndarray | int
    ) -> np.ndarray:
        cutoff_tier = self._bar_tier[rows]
        return (tier < cutoff_tier) | (tier == cutoff_tier) & (
            lowest <= self._bar_id[rows]
        )

    def _raise_bars(self) -> None:
        if not self._found:
            return
        candidates = _concat_columns(self._found)
        eligible = _rows(candidates, candidates["witness"] < NO_ID)
        eligible = _rows(
            eligible,
            np.lexsort((eligible["witness"], eligible["tier"], eligible["row"])),
        )
        cutoffs = _rows(
            eligible,
            _positions_in_group(eligible["row"]) + 1
            == self._own["depth"][eligible["row"]],
        )
        cutoffs = _rows(
            cutoffs, self._clears(cutoffs["row"], cutoffs["tier"], cutoffs["witness"])
        )
        self._bar_tier[cutoffs["row"]], self._bar_id[cutoffs["row"]] = (
            cutoffs["tier"],
            cutoffs["witness"],
        )
        self._found = [
            _rows(
                candidates,
                self._clears(
                    candidates["row"], candidates["tier"], candidates["lowest"]
                ),
            )
        ]
        # Amortize the sort by deferring the next update until the candidates grow by a fixed fraction.
        self._patience = len(self._found[0]["row"]) // 8 + FIRST_STRETCH


def _compare_profiles(
    queries: ColumnArrays,
    rows: np.ndarray,
    candidates: ColumnArrays,
    columns: np.ndarray,
    rule: NeighborRule,
) -> Iterator[ColumnArrays]:
    """Yield `(row, column, n, weight, tier)` for pairs that could be neighbours, ordered by row."""
    stars = candidates["profile"][columns]
    batch_size = max(STEP_STARS // stars.size, 1)
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        n, weight = correlations(queries["profile"][batch_rows], stars)
        tier = _compute_tiers(weight, n, rule)
        required_key = queries["needs"][batch_rows]
        has_key = ~np.isnan(stars.T[required_key]) | (required_key == ANY_KEY)[:, None]
        indices = np.nonzero((tier != 0) & (n >= rule.min_overlap) & has_key)
        values = {"n": n[indices], "weight": weight[indices], "tier": tier[indices]}
        yield {"row": batch_rows[indices[0]], "column": columns[indices[1]], **values}


def _compute_tiers(
    weight: np.ndarray | float, n: np.ndarray, rule: NeighborRule
) -> np.ndarray:
    full_trust_at = rule.full_trust_at or 1
    return -np.rint(weight * np.minimum(n, full_trust_at) / full_trust_at * 1e9).astype(
        np.int64
    )


def _positions_in_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal values. `groups` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _rows(columns: ColumnArrays, selector: np.ndarray) -> ColumnArrays:
    return {name: values[selector] for name, values in columns.items()}


def _concat_columns(parts: list[ColumnArrays]) -> ColumnArrays:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
