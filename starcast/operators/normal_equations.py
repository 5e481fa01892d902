"""Batched ridge regression for many ids within a single task.

An id's ratings are reduced to one row of sufficient statistics: the upper triangle of the Gram
matrix of the other axis's factors, those factors weighted by the stars, and the rating count. These
rows are additive, so an id's ratings can be partially aggregated in different tasks.
"""

import numpy as np

# Minimum ridge penalty as a fraction of a system's trace. Anything smaller is lost to rounding.
MIN_RELATIVE_RIDGE = 1e-12


def stats_row_size(rank: int) -> int:
    """Return the length of a row of sufficient statistics."""
    return rank * (rank + 1) // 2 + rank + 1


def accumulate_stats(
    group_idx: np.ndarray,
    min_groups: int,
    factors: np.ndarray,
    n: np.ndarray,
    stars: np.ndarray,
) -> np.ndarray:
    """Return one row of sufficient statistics per group, for at least `min_groups` groups.

    Each input entry represents `n` ratings that sum to `stars`.
    """
    factors_t, group_idx = np.ascontiguousarray(factors.T), group_idx.astype(np.intp)

    def sum_by_group(terms: np.ndarray) -> np.ndarray:
        return np.bincount(group_idx, terms, min_groups).astype(float)

    weighted = factors_t * n
    gram_upper = [
        sum_by_group(weighted[i] * factors_t[j])
        for i, j in zip(*np.triu_indices(len(factors_t)))
    ]
    return np.column_stack(
        [
            *gram_upper,
            *[sum_by_group(row * stars) for row in factors_t],
            sum_by_group(n),
        ]
    )


def solve_factors(stats: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """Solve the regularized normal equations for each row of `stats`.

    Raises `FloatingPointError` rather than let non-finite factors into a model.
    """
    rows, columns = np.triu_indices(rank)
    gram_upper, rhs, _ = np.hsplit(stats / stats[:, -1:], [len(rows), -1])
    lhs = np.empty((len(stats), rank, rank))
    lhs[:, rows, columns] = lhs[:, columns, rows] = gram_upper
    penalties = np.maximum(reg, MIN_RELATIVE_RIDGE * np.trace(lhs, axis1=1, axis2=2))
    lhs += penalties[:, None, None] * np.eye(rank)
    factors = np.linalg.solve(lhs, rhs[..., None])[..., 0]
    if not np.isfinite(factors).all():
        raise FloatingPointError(
            "The stars are too large for the factors to be finite."
        )
    return factors
