"""Versioned storage for fitted pipelines, with evaluation metrics and model promotion."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tabrisk.events import log_event
from tabrisk.folders import join_path
from tabrisk.sinks.versions import VersionedDocument, VersionedFolder


class ModelRegistry(VersionedFolder):
    """A versioned folder of models, each with its preprocessing. Saving never modifies earlier versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._promoted = VersionedDocument(spark, join_path(path, "promoted"))

    def save(self, model: PipelineModel) -> int:
        """Store ``model`` as the next version and return its number."""
        return self.publish(model.save)

    def current(self) -> int | None:
        """Return the active version: the most recently promoted one, or the latest if none has been promoted."""
        return (
            self._promoted.read()["version"]
            if self._promoted.latest()
            else self.latest()
        )

    def promote(self, version: int) -> None:
        """Make a stored version active until another is promoted, even if newer versions are saved."""
        path = self.path_of(version)
        self._promoted.replace({"version": version})
        log_event("model_promoted", path=path, version=version)

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a stored version, defaulting to the active one."""
        return PipelineModel.load(
            self.path_of(self.current() if version is None else version)
        )

    def figures(self, version: int) -> VersionedDocument:
        """Return the history of evaluation metrics for a model version."""
        return VersionedDocument(
            self.spark, join_path(self.path_of(version), "figures")
        )
