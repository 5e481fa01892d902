"""NumPy routines for profile correlations and their group-level upper bounds, run within a task.

A profile is a vector of ratings for the hot keys, with NaN for missing ratings. When centred and
normalized over the keys common to a group, the group's profiles lie within a bounding *cone*. A
correlation is 1 only if regressing one side on the other leaves no residual, and additional shared
keys can only increase the residual. The angle between a query and the cone therefore bounds the
query's correlation with every member, regardless of which other keys they share.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

MAX_LEAF_PROFILES = 4

# Sums of squares and bounds are relaxed by these tolerances, which exceed any rounding error.
SQUARES_TOLERANCE = 1e-9
BOUND_TOLERANCE = 1e-6


def to_unit_vectors(
    profiles: np.ndarray, mask: np.ndarray, key_axis: int = -1
) -> np.ndarray:
    """Centre and L2-normalize profiles over the keys in `mask`. Constant profiles become exactly 0.

    `key_axis` is the array dimension that indexes the keys. Ratings may have any finite magnitude.
    """
    reduce_kwargs = {"axis": key_axis, "keepdims": True}
    values = np.where(mask, profiles, 0)
    _, exponent = np.frexp(np.abs(values).max(**reduce_kwargs))
    values *= np.ldexp(1.0, -exponent.clip(-1000, 1000))
    values -= np.where(mask, values, -(2.0**100)).max(**reduce_kwargs)
    values *= mask
    values -= values.sum(**reduce_kwargs) / mask.sum(**reduce_kwargs).clip(1)
    values *= mask
    return values / np.sqrt((values * values).sum(**reduce_kwargs)).clip(1e-300)


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and Pearson weight for every pair of left and right profiles."""
    x = np.ascontiguousarray(left.T)[:, None]
    y = np.ascontiguousarray(right.T)[:, :, None]
    shared_mask = ~np.isnan(x) & ~np.isnan(y)
    n = shared_mask.sum(axis=0).T
    correlation = (
        (to_unit_vectors(x, shared_mask, 0) * to_unit_vectors(y, shared_mask, 0))
        .sum(axis=0)
        .T
    )
    weight = np.where(n == 2, np.sign(correlation), correlation.clip(-1, 1))
    return n, np.where(np.rint(correlation * 1e9) == 0, 0, weight)


def pair_ceilings(
    query_mask: np.ndarray, query_vectors: np.ndarray, profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and a tight correlation upper bound for every query-profile pair.

    Uses matrix products, which are much cheaper than `correlations` but may lose precision.
    """
    profile_mask = ~np.isnan(profiles)
    profile_vectors = to_unit_vectors(profiles, profile_mask).T
    profile_mask = profile_mask.T.astype(float)
    n = query_mask @ profile_mask
    query_sum = query_vectors @ profile_mask
    profile_sum = query_mask @ profile_vectors
    query_mean = query_sum / n.clip(1)
    profile_mean = profile_sum / n.clip(1)
    co_moment = (query_vectors @ profile_vectors - query_sum * profile_mean).clip(
        0
    ) + SQUARES_TOLERANCE
    sum_sq_product = (
        query_vectors**2 @ profile_mask - query_sum * query_mean - SQUARES_TOLERANCE
    ).clip(1e-100)
    sum_sq_product *= (
        query_mask @ profile_vectors**2 - profile_sum * profile_mean - SQUARES_TOLERANCE
    ).clip(1e-100)
    return n, (co_moment / np.sqrt(sum_sq_product) + BOUND_TOLERANCE).clip(max=1)


class Cone(NamedTuple):
    """A bounding cone for a group of profiles.

    `of_all` and `of_any` are masks of the keys rated by all members and by any member. The `axis`
    and the angular `radius` are computed over the `of_all` keys.
    """

    of_all: np.ndarray
    of_any: np.ndarray
    axis: np.ndarray
    radius: float

    @classmethod
    def around(cls, profiles: np.ndarray) -> Self:
        """Build a narrow cone that contains all the profiles."""
        rated_mask = ~np.isnan(profiles)
        unit_vectors = to_unit_vectors(profiles, rated_mask.all(axis=0))
        axis = to_unit_vectors(unit_vectors.sum(axis=0), rated_mask.all(axis=0))
        min_cosine = (unit_vectors @ axis).min(
            where=unit_vectors.any(axis=1), initial=1
        )
        key_masks = rated_mask.all(axis=0).astype(float), rated_mask.any(axis=0).astype(
            float
        )
        return cls(*key_masks, axis, np.arccos(max(min_cosine, -1)))

    def ceiling(self, query_mask: np.ndarray, query_vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's correlation with any member of the cone.

        `query_mask` marks the rated keys, and `query_vectors` is the output of `to_unit_vectors`.
        """
        count = (query_mask @ self.of_all).clip(1)
        query_sum = query_vectors @ self.of_all
        min_sum_sq = (
            query_vectors**2 @ self.of_all - query_sum**2 / count - SQUARES_TOLERANCE
        ).clip(0)
        max_sum_sq = query_vectors**2 @ self.of_any + SQUARES_TOLERANCE
        max_sum_sq -= (query_vectors @ self.of_any) ** 2 / (
            query_mask @ self.of_any
        ).clip(1)

        # Residual sum of squares from regressing the axis on the query with a non-negative slope.
        axis_sum = query_mask @ self.axis
        co_moment = (query_vectors @ self.axis - axis_sum * query_sum / count).clip(0)
        residual = (
            query_mask @ self.axis**2
            - axis_sum**2 / count
            - co_moment**2 / min_sum_sq.clip(1e-200)
        )
        min_angle = (np.arcsin(np.sqrt(residual.clip(0, 1))) - self.radius).clip(0)
        return (
            np.sqrt(1 - min_sum_sq / max_sum_sq * np.sin(min_angle) ** 2)
            + BOUND_TOLERANCE
        ).clip(max=1)


@dataclass(frozen=True)
class ConeTree:
    """A tree node with the bounding `cone` of the profiles at `rows`, and zero or two children."""

    cone: Cone
    rows: np.ndarray
    children: tuple[Self, ...]

    @classmethod
    def grow(cls, profiles: np.ndarray, row_indices: np.ndarray) -> Self:
        """Build the tree by splitting rows on their rated keys, or on direction if those match."""
        node_profiles = profiles[row_indices]
        cone = Cone.around(node_profiles)
        if len(row_indices) <= MAX_LEAF_PROFILES:
            return cls(cone, row_indices, ())
        if (cone.of_all < cone.of_any).any():
            is_missing = np.isnan(
                node_profiles[
                    :, np.abs(np.isnan(node_profiles).mean(axis=0) - 0.5).argmin()
                ]
            )
            splits = row_indices[is_missing], row_indices[~is_missing]
        else:
            splits = _split_by_two_means(
                to_unit_vectors(node_profiles, cone.of_all > 0), row_indices
            )
        return cls(
            cone, row_indices, tuple(cls.grow(profiles, split) for split in splits)
        )


def _split_by_two_means(
    points: np.ndarray, row_indices: np.ndarray
) -> list[np.ndarray]:
    """Split the rows in half with balanced 2-means, projecting onto the line between centroids."""
    direction = points[(points @ points.sum(axis=0)).argmin()]
    for _ in range(4):
        low, high = np.array_split(np.argsort(points @ direction, kind="stable"), 2)
        direction = points[high].mean(axis=0) - points[low].mean(axis=0)
    return [row_indices[low], row_indices[high]]
