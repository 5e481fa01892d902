"""Update stored tables incrementally as new rows arrive, without reprocessing historical data.

Each class manages one directory. Calling `merge` on an empty directory performs the initial load.
Merges are idempotent and atomic: replaying rows has no effect, and a failed merge leaves the
previous state intact. Only changed rows are written. See `starcast.neighbor_lists` for the
equivalent for neighbours.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starcast.axes import AXES, ID_KEY, ID_COLUMNS, explode_axes
from starcast.operators.changes import matching, newer_rows, unmatched
from starcast.operators.indexing import add_id_index
from starcast.operators.sketches import (
    estimate_raters,
    merge_rater_sketches,
    rater_sketches,
)
from starcast.sources.store import TableStore
from starcast.sources.workspace import Scratch, materialize


class LatestRatingStore:
    """Stores the latest row for each (user, business) pair, as determined by `order`."""

    def __init__(self, spark: SparkSession, path: str, order: Sequence[str]) -> None:
        self.store = TableStore(spark, path, {"latest": ID_COLUMNS})
        self.order = order

    def merge(self, updates: DataFrame) -> None:
        """Upsert rows. The result does not depend on batch boundaries or batch order."""
        existing = self.store.read("latest", like=updates)
        self.store.commit({"latest": newer_rows(updates, existing, self.order)})

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self.store.read("latest")


class RatingMeanStore:
    """Stores the rating count and mean for each user and business.

    Running sums cannot distinguish a redelivered event from a new rating, so processed event ids
    are also stored and are committed atomically with the updated sums.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path, {"sums": ID_KEY, "merged_events": []})

    def load_history(self, ratings: DataFrame) -> None:
        """Backfill from valid training ratings. Subsequent calls are no-ops."""
        if not self.store.notes().get("has_history"):
            self.store.commit({"sums": self._sums_with(ratings)}, has_history=True)

    def merge(self, events: DataFrame) -> None:
        """Merge valid feed events, counting each `event_id` once."""
        events = events.select("event_id", *ID_COLUMNS, "stars").distinct()
        processed_ids = self.store.read("merged_events", like=events.select("event_id"))
        with Scratch():
            new_events = materialize(unmatched(events, processed_ids, ["event_id"]))
            self.store.commit(
                {
                    "sums": self._sums_with(new_events),
                    "merged_events": new_events[["event_id"]],
                }
            )

    def read(self) -> DataFrame:
        """Return the id table `(axis, id, n, mean)`."""
        mean = col("total") / col("n")
        return self.store.read("sums").select(*ID_KEY, "n", mean.alias("mean"))

    def _sums_with(self, ratings: DataFrame) -> DataFrame:
        """Return the updated `n` and `total` for each id that appears in `ratings`."""
        deltas = explode_axes(ratings).select(*ID_KEY, lit(1).alias("n"), "stars")
        deltas = _merge_partial_sums(deltas.withColumnRenamed("stars", "total"))
        existing = matching(self.store.read("sums", like=deltas), deltas, ID_KEY)
        return _merge_partial_sums(existing.unionByName(deltas))


class IdIndexStore:
    """Stores a dense index of users and businesses. Assigned indices never change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path, {"index": []})

    def merge(self, ratings: DataFrame) -> None:
        """Assign the next available indices to new ids, in id order."""
        ids = explode_axes(ratings).select(*ID_KEY).distinct()
        with Scratch():
            new_ids = add_id_index(
                unmatched(ids, self.store.read("index", like=ids), ID_KEY)
            )
            new_counts = Counter(dict(new_ids.groupBy("axis").count().collect()))
            new_entries = new_ids.withColumn("idx", col("idx") + self.next_idx())
            self.store.commit(
                {"index": new_entries}, **(Counter(self.store.notes()) + new_counts)
            )

    def next_idx(self) -> Column:
        """Return the next available index for each row's axis, as of this call."""
        axis_sizes = self.store.notes()
        per_axis = [
            when(col("axis") == axis.name, axis_sizes.get(axis.name, 0))
            for axis in AXES
        ]
        return coalesce(*per_axis)

    def read(self) -> DataFrame:
        """Return the id table `(axis, id, idx)`."""
        return self.store.read("index")


class RaterCountStore:
    """Stores one bounded-size sketch per business to estimate its distinct rater count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path, {"sketches": ["business_id"]})

    def merge(self, ratings: DataFrame) -> None:
        """Add the raters from valid ratings to the sketches."""
        new_sketches = rater_sketches(ratings)
        existing = matching(
            self.store.read("sketches", like=new_sketches),
            new_sketches,
            ["business_id"],
        )
        self.store.commit(
            {"sketches": merge_rater_sketches(existing.unionByName(new_sketches))}
        )

    def read(self) -> DataFrame:
        """Return the estimated counts as `(business_id, raters)`."""
        return estimate_raters(self.store.read("sketches"))


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy(*ID_KEY).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
