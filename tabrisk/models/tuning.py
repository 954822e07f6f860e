"""Cross-validation and hyperparameter search for the loan default model.

Spark's ``CrossValidator`` keeps only a mean of binned ROC AUCs. These functions keep every held-out
score, so that the exact AUC of each fold can be reported.
"""

import itertools
import random
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.concurrency import map_concurrently
from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.models.features import FEATURES_COL, FeatureConfig
from tabrisk.models.forest import (
    ForestSettings,
    TrainingSet,
    choose_fit_parallelism,
    prepare_training,
)
from tabrisk.operators.cleaning import filter_labelled, union_tables
from tabrisk.operators.evaluation import curve_areas
from tabrisk.operators.splitting import with_folds
from tabrisk.schemas import LABEL, ROW_ID
from tabrisk.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class Trial:
    """Cross-validation results for one hyperparameter combination."""

    settings: ForestSettings
    rows_validated: int
    fold_roc_auc: list[float]

    @property
    def mean_roc_auc(self) -> float:
        """The unweighted mean ROC AUC across folds."""
        return fmean(self.fold_roc_auc)


def grid_settings(param_grid: Mapping[str, Sequence[int]]) -> list[ForestSettings]:
    """Return every combination in ``param_grid``, which maps ``ForestSettings`` fields to candidate values."""
    return [
        ForestSettings(**dict(zip(param_grid, values)))
        for values in itertools.product(*param_grid.values())
    ]


def random_settings(
    param_grid: Mapping[str, Sequence[int]], count: int, seed: int = DEFAULT_SEED
) -> list[ForestSettings]:
    """Sample ``count`` combinations from ``param_grid`` without replacement."""
    return random.Random(seed).sample(grid_settings(param_grid), count)


def held_out_scores(
    loans: DataFrame,
    candidates: Sequence[ForestSettings],
    folds: int,
    seed: int = DEFAULT_SEED,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Compute out-of-fold scores for every labelled loan and candidate, using class-weighted forests.

    Returns ``trial`` (the candidate's index), ``fold``, ``row_id``, ``label`` and ``probability``. All
    candidates share the stratified folds, and each fold's preprocessing is fitted and applied once.
    """
    spark = loans.sparkSession
    folds_df = with_folds(
        filter_labelled(loans), [ROW_ID], folds, seed, stratify_by=LABEL
    )
    columns = ["trial", "fold", ROW_ID, "label", "probability"]

    def prepare_fold(fold: int) -> tuple[TrainingSet, DataFrame]:
        train_set = prepare_training(
            folds_df.filter(F.col("fold") != fold), features, weighted=True
        )
        val_df = train_set.encode(folds_df.filter(F.col("fold") == fold)).select(
            "fold", ROW_ID, LABEL, FEATURES_COL
        )
        return (
            (train_set.kept(), checkpoint_dataframe(val_df))
            if len(candidates) > 1
            else (train_set, val_df)
        )

    train_sets, val_dfs = zip(*map_concurrently(spark, prepare_fold, range(folds)))

    def fit_and_score(run: tuple[int, int]) -> DataFrame:
        trial, fold = run
        *_, forest = train_sets[fold].fit(candidates[trial]).stages
        scored_df = forest.transform(val_dfs[fold])
        labelled_df = scored_df.withColumns(
            {"trial": F.lit(trial), "label": F.col(LABEL)}
        )
        return checkpoint_dataframe(labelled_df.select(*columns))

    runs = itertools.product(range(len(candidates)), range(folds))
    return union_tables(
        map_concurrently(
            spark, fit_and_score, runs, choose_fit_parallelism(train_sets)
        ),
        columns,
    )


def evaluate_trials(
    scores: DataFrame, candidates: Sequence[ForestSettings]
) -> list[Trial]:
    """Build one ``Trial`` per candidate from the output of ``held_out_scores``."""
    metrics = sorted(curve_areas(scores, ["trial", "fold"]).collect())
    if any(row.roc_auc is None for row in metrics):
        raise ValueError(
            "A fold lacks one of the classes; use fewer folds or more rows"
        )
    trials = []
    for trial_index, settings in enumerate(candidates):
        fold_metrics = [row for row in metrics if row.trial == trial_index]
        rows_validated = sum(fold.positives + fold.negatives for fold in fold_metrics)
        trials.append(
            Trial(settings, rows_validated, [fold.roc_auc for fold in fold_metrics])
        )
    return trials


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean ROC AUC, preferring the smaller forest on ties."""
    return min(trials, key=lambda trial: (-trial.mean_roc_auc, astuple(trial.settings)))
