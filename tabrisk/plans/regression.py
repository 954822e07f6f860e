"""Regression jobs: profile a numeric table, fit a model and predict missing target values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.concurrency import run_concurrently
from tabrisk.events import log_table, log_stage
from tabrisk.functions.columns import column
from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.functions.numeric import finite_or_null
from tabrisk.models.linear import fit_least_squares, predict
from tabrisk.models.registry import ModelRegistry
from tabrisk.operators.cleaning import filter_finite
from tabrisk.operators.evaluation import compute_mse
from tabrisk.operators.ordering import first_rows
from tabrisk.operators.profiling import column_overview, describe
from tabrisk.operators.splitting import TEST, TRAIN, filter_split, with_exact_split
from tabrisk.schemas import ROW_ID
from tabrisk.sinks.files import write_files
from tabrisk.sources.delimited import CsvDialect
from tabrisk.sources.files import read_written_files
from tabrisk.sources.model_input import read_model_input

TARGET = "target"
TEST_SHARE = 0.2


def log_profile(df: DataFrame, numeric_columns: Sequence[str]) -> None:
    """Log a table's first rows, summary statistics, and column types with their non-null counts."""
    with log_stage("profile"):
        run_concurrently(
            df.sparkSession,
            lambda: log_table("first_rows", first_rows(df, [ROW_ID])),
            lambda: log_table("summary_statistics", describe(df, numeric_columns)),
            lambda: log_table("column_overview", column_overview(df)),
        )


def run_regression(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    file_format: str = "parquet",
    *,
    dialect: CsvDialect = CsvDialect(),
    target: str = TARGET,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Log a table profile, regress ``target`` on the other columns using the training set, and save the model.

    Returns each complete row's split (``side``) and ``prediction``, along with the test MSE.
    """
    df = read_model_input(spark, input_path, file_format, dialect)
    feature_cols = [name for name in df.columns if name not in (ROW_ID, target)]
    log_profile(df, [*feature_cols, target])
    with log_stage("fit"):
        split_df = with_exact_split(
            filter_finite(df, [*feature_cols, target]), [ROW_ID], test_share, seed
        )
        model = fit_least_squares(filter_split(split_df, TRAIN), feature_cols, target)
    predictions = predict(model, split_df)
    (metrics,) = log_table(
        "test_error", compute_mse(filter_split(predictions, TEST), target, "prediction")
    )
    ModelRegistry(spark, model_path).save(model)
    test_mse = F.lit(metrics.mse).cast("double").alias("test_mse")
    return predictions.select(ROW_ID, column(target), "side", "prediction", test_mse)


def run_valuation(
    df: DataFrame,
    model_path: str,
    output_path: str,
    target: str = TARGET,
    version: int | None = None,
) -> DataFrame:
    """Apply a saved regression model to rows without a finite target, then write and return the predictions."""
    spark = df.sparkSession
    unlabelled_df = df.filter(finite_or_null(column(target)).isNull())
    model = ModelRegistry(spark, model_path).load(version)
    predictions = predict(model, unlabelled_df).select(ROW_ID, "prediction")
    with log_stage("predict", path=output_path):
        write_files(predictions, output_path)
    return read_written_files(spark, output_path, schema=predictions.schema)
