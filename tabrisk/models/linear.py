"""Linear models: least squares for numeric targets, and a logistic regression baseline for loan defaults."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.functions.numeric import finite_or_null
from tabrisk.models.features import FEATURES_COL
from tabrisk.operators.balancing import class_sizes, require_both_classes
from tabrisk.operators.cleaning import filter_finite, filter_labelled
from tabrisk.operators.scaling import Standardizer

INTERCEPT = "intercept"

_SOLVER_TOLERANCE = 1e-14
_GRADIENT_TOLERANCE = 1e-7


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver fails to converge."""


def _fit(estimator: Estimator, df: DataFrame, features: Sequence[str]) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="keep"
    )
    return Pipeline(stages=[assembler, estimator]).fit(df)


def _linear_predictor(model: PipelineModel) -> Column:
    """Return the linear predictor, or null if not finite. A column expression avoids building a vector per row."""
    assembler, linear_model = model.stages
    feature_coefs = zip(
        assembler.getInputCols(), linear_model.coefficients.toArray().tolist()
    )
    return finite_or_null(
        sum(
            (column(name) * coef for name, coef in feature_coefs),
            F.lit(linear_model.intercept),
        )
    )


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the intercept and each feature's coefficient."""
    assembler, linear_model = model.stages
    feature_coefs = zip(
        assembler.getInputCols(), linear_model.coefficients.toArray().tolist()
    )
    return {INTERCEPT: linear_model.intercept, **dict(feature_coefs)}


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> PipelineModel:
    """Fit ordinary least squares with an intercept on the rows whose features and target are finite.

    The normal equations take one pass, in which each task accumulates a features-by-features Gram matrix.
    """
    valid_df = filter_finite(df, [*features, target])
    if valid_df.isEmpty():
        raise ValueError("No row has a finite target and finite features")
    # The tolerance matters only for collinear features, where MLlib falls back to an iterative solver.
    regression = LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol=target,
        solver="normal",
        maxIter=1_000,
        tol=_SOLVER_TOLERANCE,
    )
    return _fit(regression, valid_df, features)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the least-squares ``prediction``, which is null if a feature is null or not finite."""
    return df.withColumn("prediction", _linear_predictor(model))


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic regression with its feature scaler and training row count."""

    scaler: Standardizer
    model: PipelineModel
    rows_used: int

    def score(self, df: DataFrame) -> DataFrame:
        """Scale the features and add the ``probability`` of label 1, which is null if a feature is missing."""
        return self.scaler.apply(df).withColumn(
            "probability", 1 / (1 + F.exp(-_linear_predictor(self.model)))
        )


def _max_abs_gradient(
    fit: LogisticFit, df: DataFrame, label: str, l2_penalty: float
) -> float:
    residual = F.col("probability") - column(label)
    gradient_exprs = [
        (
            F.avg(residual)
            if term == INTERCEPT
            else F.avg(residual * column(term)) + 2 * l2_penalty * coef
        )
        for term, coef in coefficients(fit.model).items()
    ]
    return max(map(abs, fit.score(df).agg(*gradient_exprs).first()))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    l2_penalty: float = 0.005,
    max_iterations: int = 200,
) -> LogisticFit:
    """Fit an L2-regularized logistic regression on standardized features.

    Minimizes the mean log loss plus ``l2_penalty`` times the sum of squared coefficients. Rows without
    a 0/1 label or with a non-finite feature are dropped. MLlib returns a model even when it has not
    converged, so the gradient is checked at the returned solution.
    """
    valid_df = filter_finite(filter_labelled(df, label), features)
    class_counts = require_both_classes(class_sizes(valid_df, label))
    scaler = Standardizer.learn(valid_df, features)
    regression = LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=max_iterations,
        tol=_SOLVER_TOLERANCE,
    )
    fit = LogisticFit(
        scaler,
        _fit(regression, scaler.apply(valid_df), features),
        sum(class_counts.values()),
    )
    gradient = _max_abs_gradient(fit, valid_df, label, l2_penalty)
    if not gradient <= _GRADIENT_TOLERANCE:
        raise ConvergenceError(
            f"The logistic regression stopped with a gradient of {gradient:.3g}"
        )
    return fit
