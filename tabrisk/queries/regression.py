"""Linear regression on the appraisals and logistic regression on the staged loans."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.models.linear import coefficients, fit_least_squares, fit_logistic, predict
from tabrisk.models.registry import ModelRegistry
from tabrisk.operators.evaluation import compute_mse
from tabrisk.plans.regression import TARGET, run_regression, run_valuation
from tabrisk.queries.common import create_report_df
from tabrisk.schemas import APPRAISAL_FEATURES, LABEL, MEASURES
from tabrisk.sources.tables import load_table, table_path
from tabrisk.workspace import new_folder_path


def regression_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and split the appraisals, fit a model, and return each complete row's prediction with the test MSE."""
    return run_regression(
        spark, table_path(data_dir, "appraisals"), new_folder_path(spark, "models")
    )


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on all complete appraisals, and return its coefficients, row count and MSE."""
    appraisals = load_table(spark, data_dir, "appraisals")
    model = fit_least_squares(appraisals, APPRAISAL_FEATURES, TARGET)
    metrics = compute_mse(predict(model, appraisals), TARGET, "prediction").first()
    rows = [
        (term, value, metrics.row_count, metrics.mse)
        for term, value in coefficients(model).items()
    ]
    return create_report_df(
        spark, rows, "term string, coefficient double, rows_used bigint, mse double"
    )


def regression_score_unvalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on labelled appraisals, then write and return predictions for the unlabelled ones."""
    appraisals = load_table(spark, data_dir, "appraisals")
    model_path = new_folder_path(spark, "models")
    ModelRegistry(spark, model_path).save(
        fit_least_squares(appraisals, APPRAISAL_FEATURES, TARGET)
    )
    return run_valuation(appraisals, model_path, new_folder_path(spark, "valuations"))


def logistic_on_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a regularised logistic regression of loan default on the standardised measures."""
    fit_result = fit_logistic(
        load_table(spark, data_dir, "staged_loans"), MEASURES, LABEL
    )
    rows = [
        (term, value, fit_result.rows_used)
        for term, value in coefficients(fit_result.model).items()
    ]
    return create_report_df(
        spark, rows, "term string, coefficient double, rows_used bigint"
    )
