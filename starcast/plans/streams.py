"""Queries that run the `starcast.streaming` jobs until all available input is processed.

Pass the `folder` of an earlier run to resume from its checkpoint and read only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.axes import ITEM, ID_COLUMNS
from starcast.models.factors import FactorModel
from starcast.models.neighbors import NeighborModel
from starcast.models.registry import Model, ModelRegistry
from starcast.operators.ratings import id_means
from starcast.plans import inputs, sql
from starcast.sources.tables import stream_table
from starcast.sources.workspace import new_output_path, materialize
from starcast.streaming import feed, retraining, scoring


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest each feed event exactly once, accepting valid ratings and quarantining the rest."""
    events = stream_table(spark, data_dir, "rating_feed")
    store = feed.ingest_ratings(
        events, folder or new_output_path(spark, "ingest")
    ).finish()
    ingested = store.read("accepted").unionByName(store.read("quarantine"))
    return ingested.select("event_id", *ID_COLUMNS, "stars", "rated_on", "status")


STREAM_RATING_INGEST_SQL = f"""
SELECT DISTINCT event_id, user_id, business_id, if(isfinite(stars), stars, NULL) AS stars,
    make_timestamp(epoch_us(rated_at))::DATE AS rated_on, {sql.STATUS} AS status
FROM rating_feed"""


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest rating for each user-business pair, by event time."""
    events = stream_table(spark, data_dir, "rating_feed")
    job = feed.track_latest_ratings(
        events, folder or new_output_path(spark, "latest-ratings")
    )
    return job.finish().read("ratings").select(*ID_COLUMNS, "event_id", "stars")


STREAM_LATEST_RATINGS_SQL = f"""{sql.TABLE_CTES}
SELECT user_id, business_id, event_id, stars FROM feed
QUALIFY row_number() OVER (
    PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1"""


def stream_running_means(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute running user and business means over the feed, updated in each micro-batch."""
    events = stream_table(spark, data_dir, "rating_feed")
    job = feed.track_means(events, folder or new_output_path(spark, "running-means"))
    return job.finish().read("means")


STREAM_RUNNING_MEANS_SQL = f"""{sql.TABLE_CTES}
SELECT axis, id, count(*) AS n, avg(stars) AS mean FROM {sql.unpivot_axes("feed")} GROUP BY ALL"""


def stream_request_feedback(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each request to its pair's ratings in the next seven days, as live ground truth."""
    requests = stream_table(spark, data_dir, "requests")
    events = stream_table(spark, data_dir, "rating_feed")
    job = feed.match_feedback(
        requests, events, folder or new_output_path(spark, "feedback")
    )
    return job.finish().read("feedback")


STREAM_REQUEST_FEEDBACK_SQL = f"""{sql.TABLE_CTES}
SELECT request_id, event_id, user_id, business_id, feed.stars,
    (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM asked JOIN feed USING (user_id, business_id)
WHERE epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND 604800000000"""


def stream_cold_start_daily(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the daily share of cold-start requests, which signals when to retrain."""
    means = materialize(id_means(inputs.ratings(spark, data_dir)))
    requests = stream_table(spark, data_dir, "requests")
    job = scoring.track_cold_starts(
        requests, means, folder or new_output_path(spark, "cold-starts")
    )
    return job.finish().read("days")


STREAM_COLD_START_DAILY_SQL = f"""{sql.TABLE_CTES}
SELECT make_timestamp(epoch_us(requested_at))::DATE AS requested_on, count(*) AS n,
    count(*) FILTER (source = 'cold_user') AS cold_user,
    count(*) FILTER (source = 'cold_item') AS cold_item,
    count(*) FILTER (source = 'cold_both') AS cold_both, count(source) / count(*) AS cold_share
FROM (SELECT requested_at, {sql.COLD_SOURCE} AS source FROM asked {sql.JOIN_MEANS})
WHERE requested_at IS NOT NULL GROUP BY ALL"""


def stream_score_item_knn(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the request stream with an item-based model that is fitted and saved beforehand."""
    scored = _run_scoring_stream(
        spark,
        data_dir,
        folder,
        lambda: NeighborModel.fit(inputs.matrix(spark, data_dir), ITEM),
    )
    return scored.select("request_id", *ID_COLUMNS, "prediction", "source")


STREAM_SCORE_ITEM_KNN_SQL = f"""{sql.TABLE_CTES}
SELECT request_id, user_id, business_id, prediction, source FROM {sql.knn(ITEM)}"""


def stream_score_als(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the request stream with a factor model that is fitted and saved beforehand."""
    scored = _run_scoring_stream(
        spark,
        data_dir,
        folder,
        lambda: FactorModel.fit(inputs.ratings(spark, data_dir)),
    )
    return scored.select("request_id", *ID_COLUMNS, "source", "fallback", "prediction")


def stream_retrain_and_score(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the request stream while concurrently ingesting and retraining on the full feed.

    `model_version` identifies the model that was current when a request's micro-batch arrived.
    Requests already queued at startup are scored without waiting for a newer model.
    """
    jobs = retraining.score_while_retraining(
        inputs.ratings(spark, data_dir),
        stream_table(spark, data_dir, "rating_feed"),
        stream_table(spark, data_dir, "requests").select("request_id", *ID_COLUMNS),
        folder or new_output_path(spark, "retraining"),
    )
    scored = jobs.finish().read("predictions")
    return scored.select(
        "request_id", *ID_COLUMNS, "source", "prediction", "model_version"
    )


def _run_scoring_stream(
    spark: SparkSession, data_dir: str, folder: str | None, fit: Callable[[], Model]
) -> DataFrame:
    folder = folder or new_output_path(spark, "scoring")
    registry = ModelRegistry(spark, f"{folder}/registry")
    registry.publish_first(fit)
    requests = stream_table(spark, data_dir, "requests").select(
        "request_id", *ID_COLUMNS
    )
    return (
        scoring.score_requests(requests, registry, f"{folder}/scored")
        .finish()
        .read("predictions")
    )
