"""Queries that evaluate external scorecards against actual loan outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators.cleaning import filter_labelled
from tabrisk.operators.evaluation import (
    class_report,
    confusion_cells,
    curve_areas,
    estimate_roc_auc,
    compute_mse,
    threshold_points,
)
from tabrisk.sources.tables import load_table

SCORECARD = ("scorecard",)


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "backtest_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class for each scorecard."""
    return confusion_cells(_load_scores(spark, data_dir), SCORECARD)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return class_report(_load_scores(spark, data_dir), SCORECARD)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorecard."""
    return curve_areas(_load_scores(spark, data_dir), SCORECARD).drop("pr_auc")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorecard's ROC AUC to within 0.0012 in a single pass."""
    return estimate_roc_auc(_load_scores(spark, data_dir), SCORECARD)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's average precision, a suitable metric when defaults are rare."""
    row_count = (F.col("positives") + F.col("negatives")).alias("row_count")
    auc_metrics = curve_areas(_load_scores(spark, data_dir), SCORECARD)
    return auc_metrics.select(*SCORECARD, row_count, "positives", "pr_auc")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's full ROC and precision-recall curves for threshold selection."""
    return threshold_points(_load_scores(spark, data_dir), SCORECARD)


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's mean squared error between label and probability (Brier score)."""
    return compute_mse(
        filter_labelled(_load_scores(spark, data_dir), "label"),
        "label",
        "probability",
        SCORECARD,
    )
