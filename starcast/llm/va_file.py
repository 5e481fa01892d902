"""VA-file (Weber et al., 1998): bound distances by quantizing vectors to a few bits per dimension.

Each dimension is split into roughly equal-frequency cells, and a vector is encoded as its cell
indices. For a given set of centroids, per-dimension lookup tables hold lower and upper bounds on
each cell's contribution to each distance. Summing them prunes most centroids for most vectors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, percentile_approx, posexplode


@dataclass(frozen=True)
class QuantizationGrid:
    """Ascending cell boundaries (`marks`), one row per dimension. Cell `c` spans marks `c` to `c + 1`."""

    marks: np.ndarray
    bits: int

    @classmethod
    def fit(cls, vectors: DataFrame, bits: int) -> Self:
        """Split each dimension of `vector` at approximate quantiles, with an exact min and max."""
        num_cells = 2**bits
        quantiles = percentile_approx(
            "col", [cell / num_cells for cell in range(1, num_cells)], 4 * num_cells
        )
        boundaries = concat(array(F.min("col")), quantiles, array(F.max("col")))
        rows = (
            vectors.select(posexplode("vector"))
            .groupBy("pos")
            .agg(boundaries)
            .collect()
        )
        if (
            sum(
                (2 * max(-dim_bounds[0], dim_bounds[-1])) ** 2 for _, dim_bounds in rows
            )
            >= 2**63
        ):
            raise OverflowError(
                "The components are too large for squared distances of 64 bits."
            )
        return cls(
            np.array([dim_bounds for _, dim_bounds in sorted(rows)], np.int64), bits
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Pack each vector's cell indices into a row of bytes, using `bits` bits per dimension."""
        cells_by_dim = map(np.searchsorted, self.marks[:, 1:-1], vectors.T)
        cells = np.column_stack(list(cells_by_dim)).astype(np.uint8)
        return np.hstack(
            [np.packbits(cells >> bit & 1, axis=1) for bit in range(self.bits)]
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Unpack the output of `encode` into cell indices of shape `(dimensions, vectors)`."""
        planes = (
            np.unpackbits(packed, 1, len(self.marks))
            for packed in np.hsplit(codes, self.bits)
        )
        return np.ascontiguousarray(
            sum(plane << bit for bit, plane in enumerate(planes)).T
        )

    def lookup_tables(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared-distance terms indexed by dimension, cell, lower/upper bound and centroid.

        The squared distance to a pivot (the mean centroid) is subtracted. This preserves the
        centroid ranking and cancels the quantization error common to all distances. The remaining
        term is linear within a cell, so its extremes lie on the cell boundaries.
        """
        pivot = centroids.sum(axis=0) // len(centroids)
        boundaries = self.marks[:, :, None]
        terms = (boundaries - centroids.T[:, None]) ** 2 - (
            boundaries - pivot[:, None, None]
        ) ** 2
        return np.sort(np.stack([terms[:, :-1], terms[:, 1:]], axis=2), axis=2)


def candidate_centroid_mask(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """For each vector, flag the centroids whose lower bound is at most the smallest upper bound."""
    bounds = np.zeros((cells.shape[1], *tables.shape[2:]), np.int64)
    for table, dim_cells in zip(tables, cells):
        bounds += table.take(dim_cells, axis=0)
    return bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)
