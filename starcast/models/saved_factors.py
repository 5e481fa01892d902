"""Persisted model factors, bucketed by id to minimize the data read and shuffled per request.

A model is a list of *layers*, each a bucketed table of ids for one axis. Training produces one base
layer per axis, which is never rewritten. Ids added later are written as incremental layers. A new
layer is compacted with the preceding incremental layers unless they are over twice its size, so
both the layer count and the write amplification are logarithmic in the number of added rows.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcast.axes import AXES, Axis, prepend_axis_column, select_axis
from starcast.operators.joins import union_all
from starcast.session import run_concurrently
from starcast.sources.buckets import BucketSpec
from starcast.sources.store import TableStore
from starcast.sources.workspace import Scratch, materialize

FIELDS = {"id": "string", "n": "long", "mean": "double", "factors": "array<double>"}

# Minimum and maximum number of ids per bucket.
BUCKET_IDS = 2**15, 2**19


@dataclass(frozen=True)
class Layer:
    """Metadata for one bucketed factor table: its axis name, folder, id count and bucket count."""

    axis: str
    folder: str
    size: int
    buckets: int

    @classmethod
    def write(cls, rows: DataFrame, size: int, axis: Axis, path: str) -> Self:
        """Write `size` rows with the `FIELDS` schema to a new folder under the model `path`."""
        bucket_spec = BucketSpec.sized("id", rows, size, *BUCKET_IDS)
        folder = f"{axis.name}-{uuid4().hex}"
        bucket_spec.write(bucket_spec.arrange(rows), f"{path}/{folder}")
        return cls(axis.name, folder, size, bucket_spec.count)

    @property
    def layout(self) -> BucketSpec:
        return BucketSpec("id", self.buckets)


@dataclass(frozen=True)
class SavedFactors:
    """A snapshot of the `layers` listed in the manifest of `store` at the time it was opened."""

    store: TableStore
    layers: Sequence[Layer]

    @staticmethod
    def write(factors_df: DataFrame, path: str) -> None:
        """Write a factor table to `path`. The manifest is committed last to mark it complete."""

        def write_axis(axis: Axis) -> Layer:
            axis_df = _fields(factors_df, axis)
            return Layer.write(axis_df, axis_df.count(), axis, path)

        spark = factors_df.sparkSession
        _publish(
            TableStore(spark, path, keys={}), run_concurrently(spark, write_axis, AXES)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the current snapshot of the model at `path`."""
        store = TableStore(spark, path, keys={})
        if not (manifest_layers := store.notes().get("layers")):
            raise FileNotFoundError(f"There is no whole factor model at {path}.")
        return cls(store, [Layer(**layer) for layer in manifest_layers])

    def table(self) -> DataFrame:
        """Return the full factor table for both axes."""
        return union_all(
            prepend_axis_column(self._rows[layer], axis)
            for axis in AXES
            for layer in self._layers_of(axis)
        )

    def rows_for(self, requests: DataFrame) -> DataFrame:
        """Return a subset of `table` that includes the rows for all requested ids.

        Buckets that cannot contain a requested id are pruned, and ids are deduplicated before the
        join, so hot ids cause no skew. Single-bucket layers are returned unfiltered: they are
        small, and filtering them would shuffle all requested ids into one task.
        """

        def read_layer(layer: Layer, axis: Axis) -> DataFrame:
            bucket_spec = layer.layout
            layer_df = self._rows[layer]
            if bucket_spec.count > 1:
                requested_ids = requests.select(axis.id).toDF("id")
                bucket_ids = (
                    requested_ids.select(bucket_spec.number_of("id"))
                    .distinct()
                    .collect()
                )
                pruned_df = bucket_spec.only(
                    layer_df, [bucket_id for (bucket_id,) in bucket_ids]
                )
                layer_df = pruned_df.join(
                    bucket_spec.arrange(requested_ids.distinct()), "id", "left_semi"
                )
            return prepend_axis_column(layer_df, axis)

        return union_all(
            read_layer(layer, axis) for axis in AXES for layer in self._layers_of(axis)
        )

    def add(self, factors_df: DataFrame, axis: Axis) -> None:
        """Atomically append the rows of `factors_df` for one axis. The ids must be new.

        Existing files are never modified, so previously opened snapshots remain valid.
        """
        with Scratch():
            layer_df = materialize(_fields(factors_df, axis))
            if not (size := layer_df.count()):
                return
            base_layer, *incremental_layers = self._layers_of(axis)
            while incremental_layers and incremental_layers[-1].size <= 2 * size:
                last_layer = incremental_layers.pop()
                layer_df, size = (
                    layer_df.unionByName(self._rows[last_layer]),
                    size + last_layer.size,
                )
            new_layer = Layer.write(layer_df, size, axis, self.store.path)
        _publish(
            self.store,
            [*self._layers_of(axis.other), base_layer, *incremental_layers, new_layer],
        )

    def _layers_of(self, axis: Axis) -> list[Layer]:
        return [layer for layer in self.layers if layer.axis == axis.name]

    @cached_property
    def _rows(self) -> dict[Layer, DataFrame]:
        spark = self.store.spark
        schema = ", ".join(map(" ".join, FIELDS.items()))
        return {
            layer: layer.layout.read(spark, f"{self.store.path}/{layer.folder}", schema)
            for layer in self.layers
        }


def _fields(factors_df: DataFrame, axis: Axis) -> DataFrame:
    return select_axis(factors_df, axis, *FIELDS).toDF(*FIELDS)


def _publish(store: TableStore, layers: Sequence[Layer]) -> None:
    store.commit({}, layers=[asdict(layer) for layer in layers])
