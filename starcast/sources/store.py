"""Parquet tables with atomic commits, for incremental and streaming jobs.

A commit writes its changed rows to new folders and then publishes a versioned manifest that lists
them. Nothing is overwritten or deleted, so a failed commit leaves the previous state intact, and a
DataFrame that was read earlier keeps its snapshot. A store supports only a single writer.
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from starcast.operators.joins import union_all
from starcast.sources.files import exists, publish_json, read_json, get_size_bytes
from starcast.sources.workspace import releasing_shuffles

# Above this folder count, a commit compacts a table's newest folders; see `_merge_tiers`.
MAX_CHANGE_FOLDERS = 8


class TableStore:
    """A folder of named tables that are committed together.

    `keys` maps each table to its key columns. Committed rows are upserted by key.
    A table with no key columns is append-only.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Mapping[str, Sequence[str]]
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys

    def version(self) -> int:
        """Return the number of commits, using binary search since manifest versions have no gaps."""
        version, step = 0, 1
        while exists(self.spark, self._manifest_path(version + step)):
            version, step = version + step, step * 2
        while step > 1:
            step //= 2
            if exists(self.spark, self._manifest_path(version + step)):
                version += step
        return version

    def notes(self, version: int | None = None) -> dict:
        """Return the latest value of each commit metadata key, optionally as of `version`."""
        return self._manifest(self.version() if version is None else version)["notes"]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's current snapshot. Before its first commit, return an empty copy of `like`."""
        table_meta = self._manifest(self.version())["tables"].get(name)
        if table_meta is None:
            if like is None:
                raise FileNotFoundError(
                    f"No table {name} has been committed in {self.path}."
                )
            return like.limit(0)
        base_folder, *change_folders = table_meta["folders"]
        if not self.keys[name] or not change_folders:
            return self._scan(table_meta, table_meta["folders"])
        upserts = self._newest(
            name, [self._scan(table_meta, [folder]) for folder in change_folders]
        )
        unchanged = self._scan(table_meta, [base_folder]).join(
            upserts, list(self.keys[name]), "left_anti"
        )
        return upserts.unionByName(unchanged)

    def commit(
        self, changes: Mapping[str, DataFrame], **notes: int | str | list | None
    ) -> None:
        """Atomically upsert or append rows across tables. Pass at most one row per key.

        `notes` holds small metadata values, such as a batch number, updated in the same commit.
        """
        version = self.version()
        manifest = self._manifest(version)
        for name, df in changes.items():
            initial_meta = {"schema": df.schema.jsonValue(), "folders": []}
            table_meta = manifest["tables"].setdefault(name, initial_meta)
            table_meta["folders"].append(self._write(name, df))
            if len(table_meta["folders"]) > MAX_CHANGE_FOLDERS:
                self._merge_tiers(name, table_meta)
        manifest["notes"].update(notes)
        publish_json(self.spark, self._manifest_path(version + 1), manifest)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single folder to avoid merging on read."""
        version = self.version()
        manifest = self._manifest(version)
        manifest["tables"][name]["folders"] = [self._write(name, self.read(name))]
        publish_json(self.spark, self._manifest_path(version + 1), manifest)

    def _merge_tiers(self, name: str, table_meta: dict) -> None:
        """Run size-tiered compaction on a table's folders.

        The oldest folder that is no larger than all later ones combined, which may be the base
        folder, is merged with them. Every folder is then larger than all later ones combined, so
        the folder count and the rewrites per row grow only logarithmically with table size.
        """
        folders = table_meta["folders"]
        sizes = [
            get_size_bytes(self.spark, f"{self.path}/{folder}") for folder in folders
        ]
        for start, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[start + 1 :]):
                layers = [
                    self._scan(table_meta, [folder]) for folder in folders[start:]
                ]
                merged = (
                    self._newest(name, layers) if self.keys[name] else union_all(layers)
                )
                folders[start:] = [self._write(name, merged.hint("rebalance"))]
                return

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return read_json(self.spark, self._manifest_path(version))

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{uuid4().hex}"
        with releasing_shuffles(df.sparkSession):
            df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _scan(self, table_meta: dict, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table_meta["schema"]))
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _newest(self, name: str, layers: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row for each key, given layers ordered from oldest to newest."""
        if len(layers) == 1:
            return layers[0]
        combined = union_all(
            df.withColumn("_layer", lit(i)) for i, df in enumerate(layers)
        )
        latest_row = max_by(struct(*layers[0].columns), "_layer").alias("row")
        return combined.groupBy(*self.keys[name]).agg(latest_row).select("row.*")
