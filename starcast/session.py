"""Recommended Spark session settings and a helper to run independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

RECOMMENDED_SETTINGS = {
    # Adaptive query execution splits join partitions skewed by a hot user or business.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Matrix factorisation needs one bucket per million ratings.
    "spark.sql.sources.bucketing.maxBuckets": "10000000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

CONCURRENT_JOBS = 3

# Above this many input rows per core, a single job saturates the cluster.
BUSY_ROWS_PER_CORE = 200_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `RECOMMENDED_SETTINGS`, overridden by `settings`."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], arguments: Iterable[T], rows: int = 0
) -> list[R]:
    """Call `job` once per argument in a thread pool, so that short stages share the cluster.

    `rows` is the input row count per job. Jobs large enough to saturate the cluster run
    sequentially, since concurrency would only increase peak disk usage.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them.
    Their working tables are scoped to the caller's `Scratch` block.
    """
    is_large = rows > BUSY_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(1 if is_large else CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
