"""Streaming jobs over the request stream.

Each micro-batch runs the same code as a batch job, so both produce the same results and adaptive
query execution can split joins that are skewed by a popular business.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from starcast.functions.values import utc_date
from starcast.models.registry import ModelRegistry
from starcast.operators.fallback import COLD_SOURCES, cold_source
from starcast.operators.joins import join_id_fields
from starcast.operators.validation import usable_requests
from starcast.sources.store import TableStore
from starcast.streaming.sink import Commit, StreamJob, start_job


def score_requests(
    requests: DataFrame, registry: ModelRegistry, path: str, interval: str | None = None
) -> StreamJob:
    """Score each valid request with the registry's current model and append it to `predictions`.

    The registry is checked for each batch, so a newly published model is used without a restart.
    `model_version` records which model scored each row.
    """

    def score_batch(batch: DataFrame, commit: Commit) -> None:
        version, model = registry.current()
        commit(
            {
                "predictions": model.predict(batch).withColumn(
                    "model_version", lit(version)
                )
            }
        )

    store = TableStore(requests.sparkSession, path, {"predictions": []})
    return start_job(usable_requests(requests), store, score_batch, interval=interval)


def track_cold_starts(
    requests: DataFrame, means: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Maintain total and cold-start (unseen id) request counts per UTC date in the `days` table.

    `means` is a stored table of the mean training rating per id. A late request counts toward its
    request date, however old. The stored counts are the job's only state.
    """
    store = TableStore(requests.sparkSession, path, {"days": ["requested_on"]})
    count_cols = ("n", *COLD_SOURCES)

    def update_daily_counts(batch: DataFrame, commit: Commit) -> None:
        batch_counts = join_id_fields(batch, means, "mean").groupBy("requested_on")
        batch_counts = batch_counts.agg(
            count("*").alias("n"),
            *[
                count_if(cold_source() == source).alias(source)
                for source in COLD_SOURCES
            ],
        )
        stored_counts = store.read("days", like=batch_counts).select(
            *batch_counts.columns
        )
        daily_counts = stored_counts.unionByName(batch_counts).groupBy("requested_on")
        daily_counts = daily_counts.agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        commit(
            {
                "days": daily_counts.withColumn(
                    "cold_share", sum(map(col, COLD_SOURCES)) / col("n")
                )
            }
        )

    dated_requests = usable_requests(requests).where(isnotnull("requested_at"))
    dated_requests = dated_requests.withColumn(
        "requested_on", utc_date(col("requested_at"))
    )
    return start_job(dated_requests, store, update_daily_counts, interval=interval)
