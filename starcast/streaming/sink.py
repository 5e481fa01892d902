"""Exactly-once delivery of micro-batches to a table store."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.sources.files import read_json
from starcast.sources.store import TableStore
from starcast.sources.workspace import Scratch

# Accepts changed rows keyed by table name, plus commit metadata, like `TableStore.commit`.
Commit = Callable[..., None]

# These streams accept arbitrarily late events, so their state must be stored off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and its target table store."""

    query: StreamingQuery
    store: TableStore

    def finish(self) -> TableStore:
        """Wait for the query to terminate and return its store, raising if the query failed."""
        self.query.awaitTermination()
        return self.store


def start_job(
    stream_df: DataFrame,
    store: TableStore,
    batch_handler: Callable[[DataFrame, Commit], None],
    *,
    mode: str = "append",
    interval: str | None = None,
) -> StreamJob:
    """Start a query that calls `batch_handler(batch_df, commit)` once per micro-batch.

    The handler must call `commit` exactly once. Its scratch tables are removed after each batch.

    Spark replays a batch if the job fails before its checkpoint is written. The batch ID is
    committed together with the rows, so a replay is detected and not written again. Batch IDs are
    invalid once the checkpoint is lost or rolled back, so the job then fails rather than drop or
    duplicate rows.
    """
    checkpoint_path = f"{store.path}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = read_json(store.spark, f"{checkpoint_path}/metadata")["id"]
        commit_metadata = store.notes()
        last_batch_id = commit_metadata.get("batch_id", -1)
        if commit_metadata.get("query_id", query_id) != query_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise RuntimeError(
                f"The checkpoint does not match the tables in {store.path}. "
                "Restore the one that belongs to them, or start afresh in a new folder."
            )
        if batch_id == last_batch_id:
            # Stateful operators persist their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with Scratch():
                batch_handler(
                    batch_df,
                    partial(store.commit, query_id=query_id, batch_id=batch_id),
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _with_default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return StreamJob(writer.start(checkpointLocation=checkpoint_path), store)


@contextmanager
def _with_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query retains its startup config."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
