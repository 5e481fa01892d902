"""Retrain the factor model as ratings arrive, while continuing to score requests.

Two streaming queries run concurrently and share only a model registry. One ingests the feed and
publishes a model whenever enough new events have arrived. The other scores each batch of requests
with the current model. Training therefore never blocks scoring.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.axes import ID_COLUMNS
from starcast.models.factors import FactorModel
from starcast.models.registry import ModelRegistry
from starcast.operators.factorization import DEFAULT_ALS, AlsSettings
from starcast.operators.validation import split_by_status, with_status
from starcast.sources.store import TableStore
from starcast.sources.workspace import Scratch, materialize
from starcast.streaming.feed import deduplicate_events
from starcast.streaming.scoring import score_requests
from starcast.streaming.sink import Commit, StreamJob, start_job

# Retrain once new events exceed this fraction of the current model's training set.
MIN_GROWTH = 0.02


@dataclass(frozen=True)
class LiveScoring:
    """The running training and scoring queries, and their shared model registry."""

    trainer: StreamJob
    scorer: StreamJob
    models: ModelRegistry

    def finish(self) -> TableStore:
        """Wait for both queries, and return the scorer's store. If one fails, both stop."""
        queries = [self.trainer.query, self.scorer.query]
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                pass
        finally:
            self.stop()
        return self.scorer.store

    def stop(self) -> None:
        """Stop both queries. They resume from their checkpoints if restarted on the same folder."""
        self.trainer.query.stop()
        self.scorer.query.stop()


def score_while_retraining(
    history: DataFrame,
    feed: DataFrame,
    requests: DataFrame,
    path: str,
    interval: str | None = None,
    settings: AlsSettings = DEFAULT_ALS,
) -> LiveScoring:
    """Start or resume both queries under `path`. The initial model is trained on `history` only."""
    registry = ModelRegistry(history.sparkSession, f"{path}/registry")
    registry.publish_first(lambda: FactorModel.fit(history, settings))
    trainer = ingest_and_retrain(
        history, feed, registry, f"{path}/ingested", interval, settings
    )
    try:
        scorer = score_requests(requests, registry, f"{path}/scored", interval)
    except BaseException:
        trainer.query.stop()
        raise
    return LiveScoring(trainer, scorer, registry)


def ingest_and_retrain(
    history: DataFrame,
    feed: DataFrame,
    registry: ModelRegistry,
    path: str,
    interval: str | None = None,
    settings: AlsSettings = DEFAULT_ALS,
) -> StreamJob:
    """Append deduplicated events of any event time to `accepted` or `quarantine`, and retrain if due.

    A model is published before its batch is committed. If the job fails in between, the replayed
    batch is committed without retraining, because the model already includes its events.
    """
    store = TableStore(feed.sparkSession, path, {"accepted": [], "quarantine": []})

    def retrain_and_commit(batch: DataFrame, commit: Commit) -> None:
        changes = split_by_status(materialize(batch))
        events = store.read("accepted", like=changes["accepted"]).unionByName(
            changes["accepted"]
        )
        retrain_if_due(history, events, registry, settings=settings)
        commit(changes)

    return start_job(
        with_status(deduplicate_events(feed)),
        store,
        retrain_and_commit,
        interval=interval,
    )


def retrain_if_due(
    history: DataFrame,
    events: DataFrame,
    registry: ModelRegistry,
    min_growth: float = MIN_GROWTH,
    settings: AlsSettings = DEFAULT_ALS,
) -> bool:
    """Train and publish a model on the history and all accepted events, if enough events are new."""
    event_count = events.count()
    trained_count = registry.events_learned()
    is_due = event_count - trained_count > min_growth * (
        history.count() + trained_count
    )
    if is_due:
        ratings = history.select(*ID_COLUMNS, "stars").unionByName(
            events.select(*ID_COLUMNS, "stars")
        )
        with Scratch():
            registry.publish(FactorModel.fit(ratings, settings), events=event_count)
    return is_due
