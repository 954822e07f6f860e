"""Model selection jobs for the loan default model: class balancing comparison and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.concurrency import map_concurrently
from tabrisk.events import log_event, log_stage
from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.models.features import FeatureConfig
from tabrisk.models.forest import (
    ForestSettings,
    fit_forest,
    choose_fit_parallelism,
    score,
)
from tabrisk.models.registry import ModelRegistry
from tabrisk.models.tuning import (
    Trial,
    evaluate_trials,
    select_best_trial,
    held_out_scores,
)
from tabrisk.operators.cleaning import union_tables
from tabrisk.operators.evaluation import class_metrics, curve_areas, outcome_counts
from tabrisk.operators.splitting import TEST, TRAIN, filter_split
from tabrisk.plans.training import (
    BALANCING_METHODS,
    TEST_SHARE,
    balance,
    with_stratified_split,
)
from tabrisk.schemas import LABEL, ROW_ID
from tabrisk.workspace import checkpoint_dataframe


def compare_balancing_methods(
    loans: DataFrame,
    settings: ForestSettings = ForestSettings(),
    test_share: float = TEST_SHARE,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return one row of metrics per balancing method, using the same hyperparameters and test set for each."""
    spark = loans.sparkSession
    split_df = with_stratified_split(loans, test_share, settings.seed)
    group_cols = ["method", "train_rows"]
    columns = [*group_cols, "label", "probability", "prediction"]
    training_sets = map_concurrently(
        spark,
        lambda method: balance(
            filter_split(split_df, TRAIN), method, settings.seed, features
        ),
        BALANCING_METHODS,
    )

    def fit_and_score(method: str) -> DataFrame:
        training_set = training_sets[BALANCING_METHODS.index(method)]
        scored = score(
            training_set.fit(settings), filter_split(split_df, TEST)
        ).withColumnRenamed(LABEL, "label")
        metadata_cols = {
            "method": F.lit(method),
            "train_rows": F.lit(training_set.size).cast("bigint"),
        }
        return checkpoint_dataframe(scored.withColumns(metadata_cols).select(*columns))

    scores = union_tables(
        map_concurrently(
            spark,
            fit_and_score,
            BALANCING_METHODS,
            choose_fit_parallelism(training_sets),
        ),
        columns,
    )
    metrics_df = outcome_counts(scores, group_cols).join(
        curve_areas(scores, group_cols), group_cols
    )
    positive_metrics = class_metrics(1)
    return metrics_df.select(
        *group_cols,
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        positive_metrics["support"].alias("test_defaults"),
        positive_metrics["predicted"].alias("flagged"),
        positive_metrics["correct"].alias("caught"),
        positive_metrics["precision"].alias("precision"),
        positive_metrics["recall"].alias("recall"),
        "roc_auc",
    )


def _log_cv_trial(trial: Trial) -> None:
    auc_metrics = {
        "fold_roc_auc": trial.fold_roc_auc,
        "mean_roc_auc": trial.mean_roc_auc,
    }
    log_event("cross_validation", **auc_metrics, **asdict(trial.settings))


def run_cross_validation(
    loans: DataFrame,
    settings: ForestSettings = ForestSettings(),
    folds: int = 5,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return each labelled loan's ``fold`` and out-of-fold ``probability``, logging per-fold and mean ROC AUC."""
    scores = held_out_scores(loans, [settings], folds, settings.seed, features)
    (trial,) = evaluate_trials(scores, [settings])
    _log_cv_trial(trial)
    return scores.select(ROW_ID, F.col("label").alias(LABEL), "fold", "probability")


def run_search(
    loans: DataFrame,
    model_path: str,
    candidates: Sequence[ForestSettings],
    folds: int = 3,
    *,
    seed: int = DEFAULT_SEED,
    features: FeatureConfig = FeatureConfig(),
) -> list[Trial]:
    """Cross-validate and log every candidate, then refit the best on all labelled loans and save it."""
    with log_stage("search", candidates=len(candidates), folds=folds):
        trials = evaluate_trials(
            held_out_scores(loans, candidates, folds, seed, features), candidates
        )
    for trial in trials:
        _log_cv_trial(trial)
    best_trial = select_best_trial(trials)
    with log_stage(
        "refit", mean_roc_auc=best_trial.mean_roc_auc, **asdict(best_trial.settings)
    ):
        model = fit_forest(loans, best_trial.settings, weighted=True, features=features)
        ModelRegistry(loans.sparkSession, model_path).save(model)
    return trials
