"""Tests comparing the linear models with NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabrisk.models.linear import (
    ConvergenceError,
    coefficients,
    fit_least_squares,
    fit_logistic,
    predict,
)
from tabrisk.models.registry import ModelRegistry
from tabrisk.plans.regression import run_regression
from tabrisk.queries import regression as queries
from tabrisk.schemas import APPRAISAL_FEATURES, LABEL, MEASURES
from tabrisk.sinks.files import write_files
from tabrisk.sources.tables import load_table, table_path
from tests.support import assert_rows

FEATURES = list(APPRAISAL_FEATURES)


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_complete_rows(data_dir, table, columns):
    pdf = pd.read_parquet(table_path(data_dir, table))
    return pdf[np.isfinite(pdf[columns]).all(axis=1)]


def build_design_matrix(features_pdf):
    return np.column_stack([np.ones(len(features_pdf)), features_pdf.to_numpy(float)])


def least_squares(pdf):
    return np.linalg.lstsq(
        build_design_matrix(pdf[FEATURES]), pdf["target"].to_numpy()
    )[0]


def test_coefficients_and_mse_match_numpy(spark, data_dir):
    pdf = read_complete_rows(data_dir, "appraisals", [*FEATURES, "target"])
    solution = least_squares(pdf)
    mse = float(
        np.mean((build_design_matrix(pdf[FEATURES]) @ solution - pdf["target"]) ** 2)
    )
    expected = [
        (term, value, len(pdf), mse)
        for term, value in zip(["intercept", *FEATURES], solution)
    ]
    assert_rows(
        queries.regression_coefficients(spark, data_dir), expected, tolerance=1e-8
    )


def test_regression_job_fits_train_split_and_reports_test_mse(spark, data_dir, events):
    result_pdf = queries.regression_train_evaluate(spark, data_dir).toPandas()
    pdf = read_complete_rows(data_dir, "appraisals", [*FEATURES, "target"]).merge(
        result_pdf, how="outer"
    )
    test_pdf = pdf[pdf["side"] == "test"]
    assert len(pdf) == len(result_pdf) and len(test_pdf) == math.ceil(len(pdf) / 5)
    solution = least_squares(pdf.drop(test_pdf.index))
    assert np.allclose(
        pdf["prediction"], build_design_matrix(pdf[FEATURES]) @ solution, 1e-8
    )
    assert np.allclose(
        pdf["test_mse"], np.mean((test_pdf["target"] - test_pdf["prediction"]) ** 2)
    )
    event_names = ["first_rows", "summary_statistics", "column_overview", "test_error"]
    assert [len(events(name)[0]["rows"]) for name in event_names] == [5, 7, 8, 1]


def test_regression_job_gives_same_result_from_csv_with_inferred_schema(
    spark, data_dir, tmp_path
):
    write_files(
        load_table(spark, data_dir, "appraisals"), str(tmp_path / "csv"), "csv", files=3
    )
    result_df = run_regression(
        spark, str(tmp_path / "csv"), str(tmp_path / "models"), "csv"
    )
    assert_rows(
        result_df, queries.regression_train_evaluate(spark, data_dir), tolerance=1e-8
    )
    saved_model = ModelRegistry(spark, str(tmp_path / "models")).load()
    assert list(coefficients(saved_model)) == ["intercept", *FEATURES]


def test_saved_model_scores_rows_with_missing_target(spark, data_dir):
    solution = least_squares(
        read_complete_rows(data_dir, "appraisals", [*FEATURES, "target"])
    )
    pdf = pd.read_parquet(table_path(data_dir, "appraisals")).replace(
        [math.inf, -math.inf], math.nan
    )
    unlabelled = pdf[pdf["target"].isna()]
    expected = [
        None if math.isnan(value) else value
        for value in build_design_matrix(unlabelled[FEATURES]) @ solution
    ]
    assert_rows(
        queries.regression_score_unvalued(spark, data_dir),
        zip(unlabelled["row_id"], expected),
        1e-8,
    )


@pytest.mark.parametrize("size", [1, 2, 200])
def test_least_squares_handles_collinear_and_constant_features(spark, size):
    x = F.sqrt("id")
    df = spark.range(size).withColumns(
        {"a": x, "b": 2 * x, "c": F.lit(3), "y": 5 * x + 1}
    )
    predictions_df = predict(fit_least_squares(df, ["a", "b", "c"], "y"), df)
    assert_rows(
        predictions_df.select("prediction"), predictions_df.select("y"), tolerance=1e-7
    )


def test_least_squares_raises_without_complete_rows(spark, empty):
    with pytest.raises(ValueError, match="No row"):
        queries.regression_coefficients(spark, empty)


def test_logistic_coefficients_match_newtons_method(spark, data_dir):
    pdf = read_complete_rows(data_dir, "staged_loans", list(MEASURES)).query(
        f"{LABEL} in (0, 1)"
    )
    features_pdf = pdf[list(MEASURES)]
    x = build_design_matrix((features_pdf - features_pdf.mean()) / features_pdf.std())
    y = pdf[LABEL].to_numpy()
    ridge, solution = np.diag([0.0, *[0.01] * 6]), np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ solution))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + ridge
        solution -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ solution)
    expected = [
        (term, value, len(pdf))
        for term, value in zip(["intercept", *MEASURES], solution)
    ]
    assert_rows(queries.logistic_on_scaled(spark, data_dir), expected, tolerance=1e-6)


def test_constant_feature_has_zero_coefficient(spark, small):
    loans = load_table(spark, small, "staged_loans").withColumn("dti", F.lit(0.1))
    assert coefficients(fit_logistic(loans, MEASURES, LABEL).model)["dti"] == 0


def test_fit_logistic_raises_on_non_convergence_or_single_class(spark, small):
    loans = load_table(spark, small, "staged_loans")
    with pytest.raises(ConvergenceError):
        fit_logistic(loans, MEASURES, LABEL, max_iterations=1)
    with pytest.raises(ValueError, match="Both classes"):
        fit_logistic(loans.where(f"{LABEL} = 1"), MEASURES, LABEL)
