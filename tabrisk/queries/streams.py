"""Queries that replay a full table through a streaming job in three batches, restarting after the second."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.queries.training import train_and_save_default_model
from tabrisk.sinks.versions import VersionedTable
from tabrisk.sources.archive import restore_csv_files
from tabrisk.sources.files import read_written_files
from tabrisk.sources.tables import load_table
from tabrisk.streaming.jobs import (
    start_cleaning,
    start_default_rates,
    start_feed_monitor,
    start_risk_features,
    start_scoring,
)
from tabrisk.streaming.replay import replay


def stream_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans written by the streaming cleaning job. The result matches ``clean_robust``."""
    return read_written_files(
        spark, replay(load_table(spark, data_dir, "loans"), start_cleaning)
    )


def stream_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's latest published default rates. The result matches ``default_rate_by_purpose``."""
    return VersionedTable(
        spark, replay(load_table(spark, data_dir, "loans"), start_default_rates)
    ).read()


def stream_csv_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV files and return the risk features written by the job."""
    lines = load_table(spark, data_dir, "loan_csv_lines")
    return read_written_files(
        spark, replay(lines, start_risk_features, write=restore_csv_files)
    )


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of daily metrics published by the feed monitor."""
    return VersionedTable(
        spark, replay(load_table(spark, data_dir, "loans"), start_feed_monitor)
    ).read()


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a loan default model, then return its scores for the streamed applications."""
    model_path = train_and_save_default_model(spark, data_dir)
    applications = load_table(spark, data_dir, "applications")
    return read_written_files(
        spark, replay(applications, lambda stream: start_scoring(stream, model_path))
    )
