"""Streaming queries match batch results despite out-of-order input and crashes."""

import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcast import AlsSettings, FactorModel
from starcast.models.registry import ModelRegistry
from starcast.plans import factors, inputs, streams
from starcast.sources.store import TableStore
from starcast.sources.tables import SCHEMAS, stream_table
from starcast.streaming import feed
from starcast.streaming.retraining import retrain_if_due, score_while_retraining
from tests.support import assert_same_rows, create_ratings_df, run_sql

NUM_BATCHES = 3


def write_input_batch(data_dir, target_dir, name, batch_index):
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
    batch = table.take(list(range(batch_index, len(table), NUM_BATCHES)))
    pq.write_table(batch, target_dir / f"{name}.parquet" / f"{batch_index}.parquet")


def run_in_batches(spark, data_dir, target_dir, query, source_tables):
    """Run the query in the `job` folder once per input batch, simulating a crash on the first."""
    shutil.copy(Path(data_dir) / "ratings.parquet", target_dir)
    for batch_index in range(NUM_BATCHES):
        for name in source_tables:
            write_input_batch(data_dir, target_dir, name, batch_index)
        result = query(spark, str(target_dir), str(target_dir / "job"))
        if batch_index == 0:
            # Simulate a crash between the sink write and the commit, so Spark replays the batch.
            commit_dirs = list((target_dir / "job").rglob("commits"))
            assert commit_dirs
            for commit_dir, filename in product(commit_dirs, ("0", ".0.crc")):
                (commit_dir / filename).unlink()
    return result


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_rating_ingest, ["rating_feed"]),
        (streams.stream_latest_ratings, ["rating_feed"]),
        (streams.stream_running_means, ["rating_feed"]),
        (streams.stream_request_feedback, ["requests", "rating_feed"]),
        (streams.stream_cold_start_daily, ["requests"]),
        (streams.stream_score_item_knn, ["requests"]),
    ],
)
def test_stream_matches_reference_sql_after_crash_and_restarts(
    spark, data_dir, tmp_path, query, streamed
):
    result = run_in_batches(spark, data_dir, tmp_path, query, streamed)
    _, expected = run_sql(data_dir, getattr(streams, f"{query.__name__.upper()}_SQL"))
    assert_same_rows(result.collect(), expected)


def test_rejects_store_without_matching_checkpoint(spark, data_dir, tmp_path):
    write_input_batch(data_dir, tmp_path, "rating_feed", 0)
    initial_count = streams.stream_rating_ingest(
        spark, str(tmp_path), f"{tmp_path}/job"
    ).count()
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "job", tmp_path / "copy", ignore=ignore_checkpoint)
    write_input_batch(data_dir, tmp_path, "rating_feed", 1)
    for _ in ("with no checkpoint", "with the new one of the failed start"):
        with pytest.raises(StreamingQueryException, match="checkpoint does not match"):
            streams.stream_rating_ingest(spark, str(tmp_path), f"{tmp_path}/copy")
    assert (
        streams.stream_rating_ingest(spark, str(tmp_path), f"{tmp_path}/job").count()
        > initial_count
    )


def test_hot_join_key_matches_are_distributed_across_tasks(spark, tmp_path):
    for name in ("requests", "rating_feed"):
        df = spark.range(200).selectExpr(
            "id", "'u'", "'b'", "4d", "timestamp_seconds(0)"
        )
        df.toDF(*SCHEMAS[name].names).write.parquet(f"{tmp_path}/{name}.parquet")
    matches = streams.stream_request_feedback(spark, str(tmp_path))
    rows_per_task = [
        row["count"] for row in matches.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_task) == matches.distinct().count() == 200 * 200
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_ingest_quarantines_invalid_events(spark, data_dir, tmp_path):
    events = stream_table(spark, data_dir, "rating_feed")
    store = feed.ingest_ratings(events, str(tmp_path)).finish()
    statuses = {
        name: {row.status for row in store.read(name).collect()} for name in store.keys
    }
    assert statuses == {
        "accepted": {"ok"},
        "quarantine": {"bad_user", "bad_business", "bad_stars"},
    }


def test_repeated_events_are_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = spark.range(100_000).selectExpr("7L AS event_id", "'u' AS user_id")
    duplicates.write.parquet(f"{tmp_path}/rating_feed.parquet")
    job = feed.ingest_ratings(
        stream_table(spark, str(tmp_path), "rating_feed"), f"{tmp_path}/job"
    )
    assert job.finish().read("quarantine").count() == 1
    (operator,) = job.query.lastProgress.stateOperators
    assert operator.customMetrics["numDroppedDuplicateRows"] < 1000


def test_uses_rocksdb_state_store_and_restores_session_config(
    spark, data_dir, tmp_path
):
    job = feed.track_means(stream_table(spark, data_dir, "rating_feed"), str(tmp_path))
    job.finish()
    for operator in job.query.lastProgress.stateOperators:
        assert "rocksdbPutCount" in operator.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_restarted_scorer_reuses_model_without_duplicating_rows(
    spark, data_dir, tmp_path
):
    first_run, second_run = (
        streams.stream_score_als(spark, data_dir, str(tmp_path)) for _ in range(2)
    )
    assert sorted(first_run.collect()) == sorted(second_run.collect())
    assert ModelRegistry(spark, f"{tmp_path}/registry").current()[0] == 1


def test_streaming_als_predictions_match_batch_after_crash(spark, data_dir, tmp_path):
    result = run_in_batches(
        spark, data_dir, tmp_path, streams.stream_score_als, ["requests"]
    )
    stream_rows = sorted(result.collect())
    batch_rows = sorted(factors.predict_als(spark, data_dir).collect())
    assert [row[:5] for row in stream_rows] == [row[:5] for row in batch_rows]
    assert [row[5] for row in stream_rows] == pytest.approx(
        [row[5] for row in batch_rows], abs=1e-4
    )


def test_retraining_ingests_every_event_and_scores_each_request_once(
    spark, data_dir, tmp_path
):
    source_tables = ["requests", "rating_feed"]
    scored = run_in_batches(
        spark, data_dir, tmp_path, streams.stream_retrain_and_score, source_tables
    )
    scored = scored.toPandas()
    requests = inputs.requests(spark, data_dir).toPandas()
    assert sorted(scored.request_id) == sorted(requests.request_id)

    ingested = TableStore(spark, f"{tmp_path}/job/ingested", {"accepted": []}).read(
        "accepted"
    )
    events = inputs.feed(spark, data_dir).distinct()
    assert_same_rows(ingested.select(*events.columns).collect(), events.collect())
    assert not ingested.where("rated_at IS NULL").isEmpty()

    registry = ModelRegistry(spark, f"{tmp_path}/job/registry")
    assert (registry.current()[0], registry.events_learned()) == (
        NUM_BATCHES + 1,
        events.count(),
    )
    assert scored.model_version.nunique() > 1
    is_new_user = ~scored.user_id.isin(
        inputs.ratings(spark, data_dir).toPandas().user_id
    )
    assert scored[is_new_user & (scored.source == "als")].model_version.min() > 1


def test_running_scorer_loads_new_model_without_restart(spark, tmp_path):
    def append_event(name, event_id):
        event_df = spark.sql(
            f"SELECT {event_id}L, 'new', 'b', 5d, CAST(NULL AS TIMESTAMP)"
        )
        event_df.toDF(*SCHEMAS[name].names).write.parquet(
            f"{tmp_path}/{name}.parquet", "append"
        )

    append_event("requests", 1)
    (tmp_path / "rating_feed.parquet").mkdir()
    sources = [
        stream_table(spark, str(tmp_path), name) for name in ("rating_feed", "requests")
    ]
    history = create_ratings_df(spark, [("u", "b", 3.0)])
    als_settings = AlsSettings(iterations=1)
    jobs = score_while_retraining(
        history, *sources, f"{tmp_path}/job", "0 seconds", als_settings
    )
    try:
        jobs.scorer.query.processAllAvailable()
        append_event("rating_feed", 1)
        jobs.trainer.query.processAllAvailable()
        append_event("requests", 2)
        jobs.scorer.query.processAllAvailable()
    finally:
        jobs.stop()
    scored = jobs.scorer.store.read("predictions").select(
        "request_id", "source", "model_version"
    )
    assert sorted(scored.collect()) == [(1, "cold_user", 1), (2, "als", 2)]


def test_retraining_waits_for_min_growth_threshold(spark, tmp_path):
    history = create_ratings_df(spark, [(f"u{i}", f"b{i % 3}", 3.0) for i in range(20)])
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(FactorModel.fit(history, AlsSettings(iterations=1)))

    def try_retrain(num_events):
        events = create_ratings_df(spark, [("new", "b0", 5.0)] * num_events)
        return retrain_if_due(history, events, registry, min_growth=0.2)

    assert [try_retrain(num_events) for num_events in (4, 5, 5, 9)] == [
        False,
        True,
        False,
        False,
    ]
    assert registry.current()[0] == 2
