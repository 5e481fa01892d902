"""A file-based model registry that tracks the current model version."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from starcast.models.factors import FactorModel
from starcast.models.neighbors import NeighborModel
from starcast.sources.store import TableStore
from starcast.sources.workspace import Scratch

Model = FactorModel | NeighborModel

_MODEL_CLASSES = {
    model_cls.__name__: model_cls for model_cls in (FactorModel, NeighborModel)
}


class ModelRegistry:
    """Publishes trained models to scoring jobs. A model becomes current only once fully written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path, keys={})

    def publish(self, model: Model, events: int = 0) -> None:
        """Save a model and make it current. `events` is the number of feed events it was trained on."""
        model_dir = f"models/{uuid4().hex}"
        model.save(f"{self.store.path}/{model_dir}")
        self.store.commit(
            {}, folder=model_dir, kind=type(model).__name__, events=events
        )

    def publish_first(self, fit_fn: Callable[[], Model]) -> None:
        """Fit and publish a model only if none exists, so that a restarted job reuses its model."""
        if self.store.version() == 0:
            with Scratch():
                self.publish(fit_fn())

    def current(self) -> tuple[int, Model]:
        """Return `(version, model)` for the current model. Versions start at 1."""
        version = self.store.version()
        if version == 0:
            raise FileNotFoundError(
                f"No model has been published in {self.store.path}."
            )
        metadata = self.store.notes(version)
        path = f"{self.store.path}/{metadata['folder']}"
        return version, _MODEL_CLASSES[metadata["kind"]].load(self.store.spark, path)

    def events_learned(self) -> int:
        """Return the number of feed events the current model was trained on."""
        return self.store.notes().get("events", 0)
