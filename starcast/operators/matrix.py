"""The sparse rating matrix used as input by all neighborhood methods."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starcast.axes import ID_COLUMNS, Axis
from starcast.operators.indexing import build_index
from starcast.operators.joins import join_id_fields
from starcast.operators.ordering import top_k
from starcast.operators.ratings import latest_cells
from starcast.operators.tags import with_hashed_ids
from starcast.sources.workspace import materialize


@dataclass(frozen=True)
class RatingMatrix:
    """Training ratings represented as two materialized tables.

    `index` is the id table `(axis, id, n, mean, idx)`, computed over all ratings. `cells` holds the
    latest rating of each user-business pair, as `seq` and `stars`, with the `idx`, `n` and `mean`
    of both ids. Denormalizing these is cheap in a columnar table and saves every later step a join.
    """

    index: DataFrame
    cells: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame) -> RatingMatrix:
        """Build the matrix from valid ratings `(seq, user_id, business_id, stars)`."""
        index = build_index(ratings)
        hashed_ratings, hashed_index = with_hashed_ids(ratings, index)
        cells = join_id_fields(
            latest_cells(hashed_ratings).drop("n"), hashed_index, "idx", "n", "mean"
        )
        return cls(index, materialize(cells.drop(*ID_COLUMNS)))

    def latest_per(self, axis: Axis, limit: int) -> RatingMatrix:
        """Return a matrix with only the `limit` most recently rated cells per id on `axis`."""
        recent_cells = top_k(self.cells, [axis.idx], [desc("seq")], limit).drop("rank")
        return replace(self, cells=materialize(recent_cells))

    def save(self, path: str) -> None:
        """Write both tables as Parquet to a new directory."""
        self.index.write.parquet(f"{path}/index")
        self.cells.write.parquet(f"{path}/cells")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingMatrix:
        """Read a matrix written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/index"), spark.read.parquet(f"{path}/cells")
        )
