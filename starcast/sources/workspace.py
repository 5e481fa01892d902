"""Scratch storage for intermediate results in the cluster's shared folder.

A result that is read more than once, or that must be stable across task retries, is materialized as
Parquet under `spark.checkpoint.dir`. Unlike a cache, it survives executor loss, supports column
pruning and gives the optimizer accurate size statistics. Its upstream shuffle files are deleted
immediately, so a job's peak disk usage is that of its largest step rather than the sum of all steps.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active `releasing_shuffles` contexts and the setting's original value.
_shuffle_cleanup_sessions: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()

# The temporary folders of the innermost active `Scratch` context.
_active_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("open_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which is shared by all executors.

    In local mode, this falls back to a temporary folder if none is configured. On a cluster that
    would be a different folder on each machine, so the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = _local_temp_folder()
    return folder.rstrip("/")


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="starcast-")).as_uri()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that persists after the run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each action's shuffle files as soon as it finishes.

    They would otherwise remain until garbage collection. Contexts in different threads may overlap;
    the last one to exit restores the session's original setting.
    """
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_sessions.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_sessions[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original = _shuffle_cleanup_sessions.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_sessions[spark] = ref_count - 1, original
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original)


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write the rows as a new Parquet table, and return a DataFrame that reads it."""
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_working_path(spark: SparkSession) -> str:
    """Return a path for a new intermediate table.

    The enclosing `Scratch` context handles its cleanup. Without one, it is deleted when Spark exits.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _active_scratch_folders.get([]).append(folder)
    return f"{folder.path}/rows"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write the rows to a `new_working_path` and return the resulting table."""
    return write_table(rows, new_working_path(rows.sparkSession), **options)


class Scratch:
    """A context manager that deletes its intermediate tables on exit.

    Tables retained with `keep` are transferred to the enclosing context instead. Only folders
    created by `new_working_path` within this context are ever deleted.
    """

    def __enter__(self) -> Self:
        self._folders: list[TemporaryFolder] = []
        self._kept: list[TemporaryFolder] = []
        self._token = _active_scratch_folders.set(self._folders)
        return self

    def keep(self, *results: DataFrame) -> None:
        """Retain the tables that `results` read, and immediately delete this context's other tables."""
        referenced_folders = {
            file.split("/")[-3] for df in results for file in df.inputFiles()
        }
        self._kept = [
            folder for folder in self._folders if folder.name in referenced_folders
        ]
        self._remove_the_rest()

    def result(self, rows: DataFrame) -> DataFrame:
        """Call `keep` on a single DataFrame and return it."""
        self.keep(rows)
        return rows

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        _active_scratch_folders.reset(self._token)
        if exc_type:
            self._kept = []
        self._remove_the_rest()
        _active_scratch_folders.get([]).extend(self._kept)

    def _remove_the_rest(self) -> None:
        for folder in self._folders:
            if folder not in self._kept:
                folder.remove()
        self._folders[:] = self._kept
