"""Hadoop file system helpers for small files such as manifests and model settings."""

import json
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, qualified with its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names_in(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern. A missing folder is treated as empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    statuses = fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a JSON file written by `publish_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: dict) -> None:
    """Serialize `content` as JSON and write it atomically with `publish_text`."""
    publish_text(spark, path, json.dumps(content))


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, staging_path = _resolve_hadoop_path(
        spark, f"{path.rpartition("/")[0]}/.{uuid4().hex}.draft"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)


class TemporaryFolder:
    """A new, uniquely named folder under `parent`, deleted on Spark exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "steps") -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def hand_over(self, name: str, target: str) -> None:
        """Move one of this folder's files or subfolders to an unused path on the same file system."""
        (_, src), (_, dst) = (
            _resolve_hadoop_path(self._spark, path)
            for path in (f"{self.path}/{name}", target)
        )
        if self._system.exists(dst) or not self._system.rename(src, dst):
            raise FileExistsError(target)

    def remove(self) -> None:
        """Delete the folder and all its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
