"""Schemas and readers for the typed input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _rated_pairs_schema(order: str, time: str) -> StructType:
    return StructType(
        [
            StructField(order, LongType()),
            StructField("user_id", StringType()),
            StructField("business_id", StringType()),
            StructField("stars", DoubleType()),
            StructField(time, TimestampType()),
        ]
    )


def _attributes_schema(order: str, key: str, tags: str, level: str) -> StructType:
    return StructType(
        [
            StructField(order, LongType()),
            StructField(key, StringType()),
            StructField("city", StringType()),
            StructField(tags, ArrayType(StringType())),
            StructField(level, IntegerType()),
        ]
    )


LINES_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("line_text", StringType())]
)

SCHEMAS = {
    "ratings": _rated_pairs_schema(order="seq", time="rated_at"),
    "requests": _rated_pairs_schema(order="request_id", time="requested_at"),
    "rating_feed": _rated_pairs_schema(order="event_id", time="rated_at"),
    "rating_lines": LINES_SCHEMA,
    "request_lines": LINES_SCHEMA,
    "score_lines": LINES_SCHEMA,
    "businesses": _attributes_schema(
        "listing_no", "business_id", tags="categories", level="price"
    ),
    "users": _attributes_schema(
        "account_no", "user_id", tags="interests", level="age_band"
    ),
}

BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but fail fast on a missing column or a type mismatch."""
    actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"Table {name} does not match its schema: {'; '.join(mismatches)}."
        )
    return read_table(spark, data_dir, name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    # A streaming source path must be a folder or a glob. Using a glob also supports a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)
