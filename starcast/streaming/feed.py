"""Streaming jobs over the rating feed, whose events may be late, duplicated or out of order.

Lateness is assumed to be unbounded, so these jobs set no watermark and never evict state. The state
is partitioned evenly by key and stored on disk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    unix_micros,
)

from starcast.axes import ID_KEY, ID_COLUMNS
from starcast.functions.values import SECONDS_PER_DAY, utc_date
from starcast.operators.ratings import id_means
from starcast.operators.validation import (
    split_by_status,
    usable_ratings,
    usable_requests,
    with_status,
)
from starcast.sources.store import TableStore
from starcast.streaming.sink import Commit, StreamJob, start_job

FEEDBACK_SECONDS = 7 * SECONDS_PER_DAY
MICROS_PER_SECOND = 1_000_000

# Salt values per join side. Matches for one pair and time bucket are spread over an N x N grid.
FEEDBACK_SALTS = 4


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id`.

    Spark's streaming deduplication shuffles all duplicates of an event to one task and, unlike an
    aggregation, has no map-side combine. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["event_id"]
    )


def ingest_ratings(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Append deduplicated events, with their `status` and UTC date, to `accepted` or `quarantine`."""

    def split_and_commit(batch: DataFrame, commit: Commit) -> None:
        batch.persist()
        try:
            commit(split_by_status(batch))
        finally:
            batch.unpersist()

    events = with_status(deduplicate_events(feed)).withColumn(
        "rated_on", utc_date(col("rated_at"))
    )
    store = TableStore(feed.sparkSession, path, {"accepted": [], "quarantine": []})
    return start_job(events, store, split_and_commit, interval=interval)


def track_latest_ratings(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Upsert the latest event by `rated_at` for each user-business pair into the `ratings` table.

    Null timestamps sort earliest, and ties go to the higher `event_id`. Duplicate deliveries do not
    affect a maximum, so this job needs no deduplication state.
    """
    latest_event = F.max(struct("rated_at", "event_id", "stars")).alias("newest")
    latest_ratings = (
        usable_ratings(feed)
        .groupBy(*ID_COLUMNS)
        .agg(latest_event)
        .select(*ID_COLUMNS, "newest.*")
    )
    return _publish(latest_ratings, path, "ratings", ID_COLUMNS, interval)


def track_means(feed: DataFrame, path: str, interval: str | None = None) -> StreamJob:
    """Maintain the mean rating per id in the `means` table. Each batch upserts only changed means."""
    means = id_means(deduplicate_events(usable_ratings(feed)))
    return _publish(means, path, "means", ID_KEY, interval)


def match_feedback(
    requests: DataFrame,
    feed: DataFrame,
    path: str,
    interval: str | None = None,
    within_seconds: int = FEEDBACK_SECONDS,
    num_salts: int = FEEDBACK_SALTS,
) -> StreamJob:
    """Join each request to subsequent ratings of the same pair, and append the matches to `feedback`.

    The join window is inclusive at both ends, and either side may arrive first. The join key
    includes a time bucket as long as the window, so an event is not compared with the pair's entire
    history.

    Adaptive query execution cannot split a skewed stream-stream join, so the key is salted with a
    `num_salts` x `num_salts` grid. Each request is replicated across one grid row and each event
    across one grid column. This spreads a hot key over the grid at the cost of `num_salts` times
    the state. `num_salts` must not change between restarts of a job.
    """
    window_micros = within_seconds * MICROS_PER_SECOND
    request_micros = unix_micros("requested_at")
    rating_micros = unix_micros("rated_at")

    def floor_to_bucket(micros: Column) -> Column:
        return micros - pmod(micros, lit(window_micros))

    def add_salt_columns(
        df: DataFrame, id_col: str, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        salted = df.withColumn(hashed_col, pmod(F.hash(id_col), lit(num_salts)))
        return salted.withColumn(exploded_col, explode(lit(list(range(num_salts)))))

    valid_requests = usable_requests(requests).where(isnotnull("requested_at"))
    valid_requests = valid_requests.select(
        "request_id",
        *ID_COLUMNS,
        "requested_at",
        floor_to_bucket(request_micros).alias("period"),
    )
    ratings = deduplicate_events(usable_ratings(feed).where(isnotnull("rated_at")))
    candidate_buckets = array(
        floor_to_bucket(rating_micros), floor_to_bucket(rating_micros) - window_micros
    )
    ratings = ratings.withColumn("period", explode(candidate_buckets))

    delay = rating_micros - request_micros
    valid_requests = add_salt_columns(valid_requests, "request_id", "row", "column")
    ratings = add_salt_columns(ratings, "event_id", "column", "row")
    matches = valid_requests.join(
        ratings, [*ID_COLUMNS, "period", "row", "column"]
    ).where(delay.between(0, window_micros))
    feedback = matches.select(
        "request_id",
        "event_id",
        *ID_COLUMNS,
        "stars",
        floor(delay / MICROS_PER_SECOND).alias("delay_seconds"),
    )
    return _publish(feedback, path, "feedback", [], interval)


def _publish(
    df: DataFrame, path: str, table: str, keys: list[str], interval: str | None
) -> StreamJob:
    """Write a stream to one table, upserting if the table has keys and appending otherwise."""
    return start_job(
        df,
        TableStore(df.sparkSession, path, {table: keys}),
        lambda batch, commit: commit({table: batch}),
        mode="update" if keys else "append",
        interval=interval,
    )
