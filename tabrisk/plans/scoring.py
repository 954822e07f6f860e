"""Batch scoring of loan applications with a saved loan default model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabrisk.events import log_stage
from tabrisk.models.forest import score
from tabrisk.models.registry import ModelRegistry
from tabrisk.schemas import APPLICATION_ID
from tabrisk.sinks.files import write_files
from tabrisk.sources.files import read_written_files


def deduplicate_applications(applications: DataFrame) -> DataFrame:
    """Deduplicate by application ID. The queue may redeliver a request, but duplicates are always identical."""
    return applications.dropDuplicates([APPLICATION_ID])


def predict_applications(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """Return the probability of default and predicted class for each application."""
    return score(model, applications).select(
        APPLICATION_ID, "probability", "prediction"
    )


def run_scoring(
    applications: DataFrame,
    model_path: str,
    output_path: str,
    version: int | None = None,
) -> DataFrame:
    """Score deduplicated applications, then write and return the scores. Defaults to the current model version."""
    spark = applications.sparkSession
    model = ModelRegistry(spark, model_path).load(version)
    scores = predict_applications(model, deduplicate_applications(applications))
    with log_stage("score", path=output_path):
        write_files(scores, output_path)
    return read_written_files(spark, output_path, schema=scores.schema)
