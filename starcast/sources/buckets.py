"""Bucketed Parquet tables, so that joins on the bucket key shuffle only the other side.

Tables have one file per bucket, sorted by the key. Spark reads bucketing metadata only from its
catalog, so a directory is temporarily registered as an external table to open it. The DataFrame
retains the bucketing, and the catalog is left unchanged.
"""

import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract

from starcast.operators.joins import get_shuffle_partitions
from starcast.sources.files import qualify_path
from starcast.sources.workspace import releasing_shuffles, new_working_path


@dataclass(frozen=True)
class BucketSpec:
    """Specification for hashing rows into `count` buckets on the column `key`."""

    key: str
    count: int

    @classmethod
    def sized(
        cls, key: str, rows: DataFrame, total_size: int, min_size: int, max_size: int
    ) -> Self:
        """Create a spec with one bucket per shuffle partition, subject to bucket size limits.

        The count is adjusted so each bucket holds about `min_size` to `max_size` of `total_size`.
        """
        target_count = min(
            get_shuffle_partitions(rows), math.ceil(total_size / min_size)
        )
        return cls(key, max(target_count, math.ceil(total_size / max_size), 1))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows into one partition per bucket."""
        return rows.repartition(self.count, self.key)

    def write(self, rows: DataFrame, path: str, **options: str) -> DataFrame:
        """Write the rows to a new directory and return them as a bucketed table.

        Any partitioning is accepted, but use `arrange` first to get a single file per bucket.
        """
        spark = rows.sparkSession
        writer = rows.write.options(**options).bucketBy(self.count, self.key)
        with _temporary_table_name(spark) as name, releasing_shuffles(spark):
            writer.sortBy(self.key).saveAsTable(
                name, "parquet", path=qualify_path(spark, path)
            )
            return spark.table(name)

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write the rows to a new bucketed working table and return it."""
        return self.write(rows, new_working_path(rows.sparkSession), **options)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a bucketed table saved by `write` in this or another session."""
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({self.key})"
                f" SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)

    def number_of(self, key: str) -> Column:
        """Return the bucket id for each value of the column `key`."""
        return pmod(F.hash(key), lit(self.count))

    def only(self, table: DataFrame, bucket_ids: Collection[int]) -> DataFrame:
        """Prune the table to the given buckets, without opening the files of other buckets."""
        if len(bucket_ids) == self.count:
            return table
        bucket_id = regexp_extract("_metadata.file_name", r"_([0-9]+)\.", 1).cast("int")
        return table.where(bucket_id.isin(list(bucket_ids)))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"starcast_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
