"""Parquet tables of rejected rows, with idempotent appends for safe retries.

When a run has an id, its file names include the run token, so a retry can find them without reading
other runs. Once all files are in place, the run writes an empty commit marker. Readers ignore the
marker, and later attempts skip the write if it exists.
"""

from pyspark.sql import DataFrame

from starcast.sources.files import TemporaryFolder, exists, names_in, publish_text
from starcast.sources.runs import run_token


def append_rejects(rejects: DataFrame, path: str, run_id: str | None = None) -> None:
    """Append rows to the table at `path`. The append is idempotent only if `run_id` is given.

    After a partial write, a retry appends only the missing rows, preserving duplicate counts.
    Existing data is never modified.
    """
    if run_id is None:
        rejects.write.parquet(path, "append")
        return

    spark = rejects.sparkSession
    run_prefix = f"run-{run_token(run_id)}"
    if exists(spark, marker_path := f"{path}/_{run_prefix}"):
        return
    if existing_files := [
        f"{path}/{name}" for name in names_in(spark, path, f"{run_prefix}-*")
    ]:
        rejects = rejects.exceptAll(
            spark.read.schema(rejects.schema).parquet(*existing_files)
        )

    staging = TemporaryFolder(spark, path, "_draft")
    try:
        rejects.write.parquet(f"{staging.path}/rows")
        for name in names_in(spark, f"{staging.path}/rows", "part-*"):
            staging.hand_over(f"rows/{name}", f"{path}/{run_prefix}-{name}")
        publish_text(spark, marker_path, "")
    finally:
        staging.remove()
