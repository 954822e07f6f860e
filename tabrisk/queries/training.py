"""Training, tuning, versioning and scoring queries for the loan default model."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.concurrency import map_concurrently
from tabrisk.functions.columns import explode_records
from tabrisk.models.categories import INDICATORS, RATE, CategoricalFeature
from tabrisk.models.features import FeatureConfig
from tabrisk.models.forest import (
    ForestSettings,
    feature_importances,
    fit_forest,
    choose_fit_parallelism,
    input_names,
    prepare_training,
    score,
)
from tabrisk.models.registry import ModelRegistry
from tabrisk.models.tuning import select_best_trial, grid_settings, random_settings
from tabrisk.operators.balancing import class_sizes
from tabrisk.operators.bounded import ensure_min_partitions
from tabrisk.operators.cleaning import union_tables
from tabrisk.operators.evaluation import class_metrics, outcome_counts
from tabrisk.operators.splitting import TEST, TRAIN, filter_split
from tabrisk.plans.model_selection import (
    compare_balancing_methods,
    run_cross_validation,
    run_search,
)
from tabrisk.plans.promotion import run_retraining
from tabrisk.plans.scoring import deduplicate_applications, run_scoring
from tabrisk.plans.training import (
    LARGE_FOREST,
    export_cleaned_csv,
    read_staged_loans,
    run_csv_to_model,
    run_training,
    run_training_balanced_first,
    with_stratified_split,
)
from tabrisk.queries.common import create_report_df, temporary_deliveries
from tabrisk.schemas import APPLICATION_ID, LABEL, MEASURES, PURPOSE, ROW_ID
from tabrisk.sources.tables import load_table, table_path
from tabrisk.workspace import new_folder_path, scratch_folder

GRID = {"max_depth": (4, 8), "num_trees": (20, 50)}
SEARCH_SPACE = {
    "max_depth": (4, 6, 8, 10),
    "num_trees": (20, 35, 50),
    "min_leaf_rows": (1, 5, 20),
}
BROKER_FEATURES = FeatureConfig(
    categories=(
        CategoricalFeature("broker_id", RATE),
        CategoricalFeature(PURPOSE, INDICATORS, min_share=0.01),
    )
)

_SCORE_COLUMNS = (ROW_ID, LABEL, "side", "probability", "prediction")


def _train(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    run = run_training(
        spark,
        table_path(data_dir, "staged_loans"),
        new_folder_path(spark, "models"),
        method,
    )
    return run.scores.select(*_SCORE_COLUMNS)


def train_forest_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample, split and fit 100 trees. Return scores for all rows of the balanced dataset."""
    staged_path = table_path(data_dir, "staged_loans")
    run = run_training_balanced_first(
        spark, staged_path, new_folder_path(spark, "models")
    )
    return run.scores.select("row_index", *_SCORE_COLUMNS)


def train_forest_split_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, oversample only the training set and fit 200 trees. Return scores for all labelled loans."""
    return _train(spark, data_dir, "oversample")


def train_forest_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, apply SMOTE to the training set and fit 200 trees. Return scores for all non-synthetic loans."""
    return _train(spark, data_dir, "smote")


def train_forest_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and fit 200 trees with balanced class weights. Return scores for all labelled loans."""
    return _train(spark, data_dir, "weights")


def csv_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from the raw CSV files, and return its per-class test metrics."""
    with temporary_deliveries(spark, data_dir) as deliveries:
        run = run_csv_to_model(
            spark,
            deliveries,
            new_folder_path(spark, "staged"),
            new_folder_path(spark, "models"),
        )
    metric_records = (
        {
            "label": label,
            "train_rows": F.lit(row_count).cast("bigint"),
            **class_metrics(label),
            "roc_auc": run.roc_auc,
        }
        for label, row_count in class_sizes(filter_split(run.scores, TRAIN)).items()
    )
    test_df = filter_split(run.scores, TEST).withColumnRenamed(LABEL, "label")
    return outcome_counts(test_df).select(explode_records(metric_records)).drop("f1")


def train_from_cleaned_csv(
    spark: SparkSession, data_dir: str, files: int | None = 1
) -> DataFrame:
    """Export the cleaned loans to CSV without a key, then oversample, apply a stratified split and fit 200 trees.

    Return every row of the balanced dataset with its split and score. The result does not depend on ``files``.
    """
    loans = load_table(spark, data_dir, "loans")
    model_dir = new_folder_path(spark, "models")
    with scratch_folder(spark, "cleaned-csv") as path:
        dialect = export_cleaned_csv(loans, path, files)
        run = run_training_balanced_first(
            spark,
            path,
            model_dir,
            LARGE_FOREST,
            stratify=True,
            weighted=True,
            file_format="csv",
            dialect=dialect,
        )
    loan_cols = [
        F.col(name).cast(loans.schema[name].dataType)
        for name in (PURPOSE, *MEASURES, LABEL)
    ]
    return run.scores.select(
        "row_index", *loan_cols, "side", "probability", "prediction"
    )


def train_score_broker_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest with target-encoded brokers and rare purposes grouped, then save, reload and score with it.

    Return the encoded features and score for every labelled loan and every application.
    """
    model_dir = new_folder_path(spark, "models")
    run_training(
        spark,
        table_path(data_dir, "staged_loans"),
        model_dir,
        features=BROKER_FEATURES,
        score_train=False,
    )
    loans = with_stratified_split(
        load_table(spark, data_dir, "staged_loans")
    ).withColumn("source", F.lit("loan"))
    applications = deduplicate_applications(
        load_table(spark, data_dir, "applications")
    ).withColumns(
        {
            "source": F.lit("application"),
            ROW_ID: F.col(APPLICATION_ID),
            LABEL: F.lit(None),
            "side": F.lit("new"),
        }
    )
    model = ModelRegistry(spark, model_dir).load()
    metadata_cols = ["source", ROW_ID, LABEL, "side"]
    scored = score(
        model,
        union_tables(
            [ensure_min_partitions(loans), applications],
            [*metadata_cols, *input_names(model)],
        ),
    )
    results = scored.select(
        *metadata_cols, "broker_rate", "purpose_group", "probability", "prediction"
    )
    return results.withColumnRenamed(ROW_ID, "record_id")


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    train_before: Sequence[date] = (date(2024, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Train on the loans issued before each cutoff date in turn, and promote the better model.

    Return both versions' scores for loans issued since the last cutoff, with their metrics and an ``is_current`` flag.
    """
    loans = load_table(spark, data_dir, "loans")
    model_dir = new_folder_path(spark, "models")
    *_, evaluations = (
        run_retraining(loans, model_dir, cutoff, judge_from=max(train_before))
        for cutoff in train_before
    )
    registry = ModelRegistry(spark, model_dir)

    def build_version_report(version: int) -> DataFrame:
        metrics = registry.figures(version).read()
        return evaluations[version].scores.select(
            F.lit(version).alias("version"),
            "id",
            F.col("label").alias(LABEL),
            "probability",
            F.lit(metrics["train_rows"]).cast("bigint").alias("train_rows"),
            F.lit(metrics["roc_auc"]).alias("roc_auc"),
            F.lit(version == registry.current()).alias("is_current"),
        )

    reports = list(map(build_version_report, evaluations))
    return union_tables(reports, reports[0].columns)


def compare_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for four forests that differ only in how they handle class imbalance."""
    loans = read_staged_loans(spark, table_path(data_dir, "staged_loans"))
    return compare_balancing_methods(loans, ForestSettings(num_trees=50))


def forest_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the out-of-fold score for every labelled loan."""
    return run_cross_validation(
        load_table(spark, data_dir, "staged_loans"), ForestSettings(num_trees=50)
    )


def _search(
    spark: SparkSession, data_dir: str, candidates: Sequence[ForestSettings]
) -> DataFrame:
    trials = run_search(
        load_table(spark, data_dir, "staged_loans"),
        new_folder_path(spark, "models"),
        candidates,
    )
    best_trial = select_best_trial(trials)
    rows = [
        (
            trial.settings.max_depth,
            trial.settings.num_trees,
            trial.settings.min_leaf_rows,
            trial_no,
            trial.rows_validated,
            trial.fold_roc_auc,
            trial.mean_roc_auc,
            trial is best_trial,
        )
        for trial_no, trial in enumerate(trials, 1)
    ]
    schema = """max_depth int, num_trees int, min_leaf_rows int, trial_no int, rows_validated bigint,
                 fold_roc_auc array<double>, mean_roc_auc double, is_best boolean"""
    return create_report_df(spark, rows, schema)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every hyperparameter combination in ``GRID``, save the best model and return all trials."""
    return _search(spark, data_dir, grid_settings(GRID)).drop(
        "min_leaf_rows", "trial_no"
    )


def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four random combinations from ``SEARCH_SPACE``, save the best model and return all trials."""
    return _search(spark, data_dir, random_settings(SEARCH_SPACE, count=4))


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a class-weighted forest trained on all labelled loans."""
    model = fit_forest(load_table(spark, data_dir, "staged_loans"), weighted=True)
    return create_report_df(
        spark, feature_importances(model).items(), "feature string, importance double"
    )


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an unweighted and then a weighted forest, and score applications with each before and after reloading."""
    loans = load_table(spark, data_dir, "staged_loans")
    applications = deduplicate_applications(load_table(spark, data_dir, "applications"))
    registry = ModelRegistry(spark, new_folder_path(spark, "models"))
    unweighted = prepare_training(loans, weighted=False)
    training_sets = [unweighted, replace(unweighted, weighted=True)]
    models = map_concurrently(
        spark,
        lambda dataset: dataset.fit(ForestSettings()),
        training_sets,
        choose_fit_parallelism(training_sets),
    )
    fitted_models = {registry.save(model): model for model in models}

    def compare_scores(version: int) -> DataFrame:
        fitted_df = score(fitted_models[version], applications).withColumnRenamed(
            "probability", "probability_fitted"
        )
        comparison_df = score(registry.load(version), fitted_df).withColumnRenamed(
            "probability", "probability_loaded"
        )
        is_latest = version == registry.latest()
        return comparison_df.withColumns(
            {"version": F.lit(version), "is_latest": F.lit(is_latest)}
        )

    columns = [
        "version",
        APPLICATION_ID,
        "probability_fitted",
        "probability_loaded",
        "is_latest",
    ]
    return union_tables(map_concurrently(spark, compare_scores, fitted_models), columns)


def train_and_save_default_model(spark: SparkSession, data_dir: str) -> str:
    """Train a class-weighted forest on all labelled staged loans, save it to a new registry and return the path."""
    path = new_folder_path(spark, "models")
    ModelRegistry(spark, path).save(
        fit_forest(load_table(spark, data_dir, "staged_loans"), weighted=True)
    )
    return path


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a loan default model, score every application and return the stored scores."""
    applications = load_table(spark, data_dir, "applications")
    return run_scoring(
        applications,
        train_and_save_default_model(spark, data_dir),
        new_folder_path(spark, "scores"),
    )
