"""The input contract for documents, and the DataFrame helpers shared by all corpus operators.

Edge cases are handled as follows:

- `doc_id` is the primary key. Rows with a null `doc_id` are skipped, and duplicate ids keep the row
  with the greatest text.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- An operator reads only the columns that it names, so extra columns never collide with its own.
  Filters return all input columns unchanged.
- Empty input yields an empty result with the usual schema.

Operators scan their input more than once, so it should be a table rather than an expensive query.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
)

from starcast.operators.joins import lookup
from starcast.sources.workspace import materialize

# Key tables up to this size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = 32 * 2**20
BYTES_PER_KEY = 32

LOW_FOOTPRINT_SETTINGS = {
    # A step may shuffle the whole corpus, so delete its shuffle files without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}

JoinHint = Callable[[DataFrame], DataFrame]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping all columns. Only ids are shuffled if all are unique."""
    valid_df = docs.where(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df

    duplicate_ids = materialize_compact(duplicate_ids)
    duplicates_df = semi_join(valid_df, duplicate_ids).select(
        "doc_id", "text", struct("*").alias("row")
    )
    max_row = max_by("row", struct("text", col("row").cast("string")))
    deduped_df = (
        duplicates_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return anti_join(valid_df, duplicate_ids).union(materialize_compact(deduped_df))


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Return non-null `(doc_id, text)` and any extra `columns`, deduplicated by `doc_id`."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return distinct_documents(docs.select(col("doc_id").cast("long"), text, *columns))


def assign_fold(num_folds: int) -> Column:
    """Return the CRC-32 of `doc_id` modulo `num_folds`, a split that any tool can reproduce."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys_df`, whose only column is the join key.

    `keys_df` is scanned twice, first to estimate its size.
    """
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`, the complement of `semi_join`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    (join_key,) = keys_df.columns
    keys_df = keys_df.select(
        col(join_key).cast(df.schema[join_key].dataType).alias("key")
    )
    wrapped_df = df.select(col(join_key).alias("key"), struct("*").alias("row"))
    size_bytes = keys_df.agg(
        F.sum(octet_length(col("key").cast("string")) + BYTES_PER_KEY)
    ).first()[0]
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return wrapped_df.join(broadcast(keys_df), "key", how).select("row.*")
    return lookup(wrapped_df, keys_df, ["key"], how).select("row.*")


def broadcast_hint(max_rows: int) -> JoinHint:
    """Return `F.broadcast` if `max_rows` rows of a few numeric columns fit, otherwise a no-op."""
    return (
        broadcast if max_rows * 2 * BYTES_PER_KEY <= BROADCAST_BYTES else lambda df: df
    )


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize `df` as a zstd-compressed working table that survives executor loss."""
    with lean_settings(df.sparkSession):
        return materialize(df, compression="zstd")


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `LOW_FOOTPRINT_SETTINGS` to the actions in a block, then restore the session config."""
    original_conf = {key: spark.conf.get(key) for key in LOW_FOOTPRINT_SETTINGS}
    try:
        for key, value in LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
