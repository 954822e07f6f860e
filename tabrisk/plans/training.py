"""Training jobs for the loan default model: split, balance, fit, evaluate and save."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.concurrency import run_concurrently
from tabrisk.events import log_event, log_table, log_stage
from tabrisk.folders import join_path
from tabrisk.functions.columns import column
from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.functions.numeric import is_finite
from tabrisk.models.features import FeatureConfig
from tabrisk.models.forest import (
    ForestSettings,
    TrainingSet,
    sort_for_scoring,
    input_names,
    prepare_training,
    score,
)
from tabrisk.models.registry import ModelRegistry
from tabrisk.operators.balancing import class_sizes, oversample, synthesize_minority
from tabrisk.operators.bounded import ensure_min_partitions
from tabrisk.operators.cleaning import clean_loans, filter_labelled
from tabrisk.operators.evaluation import class_report, confusion_cells, curve_areas
from tabrisk.operators.ordering import with_random_index
from tabrisk.operators.splitting import TEST, TRAIN, filter_split, with_exact_split
from tabrisk.plans.loan_etl import read_delivery
from tabrisk.schemas import LABEL, LOAN_RECORD_SCHEMA, MEASURES, PURPOSE, ROW_ID
from tabrisk.sinks.files import write_files
from tabrisk.sources.delimited import CsvDialect
from tabrisk.sources.model_input import read_model_input
from tabrisk.workspace import checkpoint_dataframe

TEST_SHARE = 0.4
BALANCING_METHODS = ("none", "weights", "oversample", "smote")
LARGE_FOREST = ForestSettings(num_trees=200)


@dataclass(frozen=True)
class TrainingRun:
    """Training result: the saved model version, its scores (train and test by default) and its test ROC AUC."""

    version: int
    scores: DataFrame
    roc_auc: float | None


def read_staged_loans(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    features: FeatureConfig = FeatureConfig(),
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read labelled loans from a staging table, selecting the row ID, feature and label columns."""
    labelled = filter_labelled(read_model_input(spark, path, file_format, dialect))
    return labelled.select(ROW_ID, *features.input_columns(), LABEL)


def with_stratified_split(
    loans: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled loans with a ``side`` column holding an exact stratified train/test split."""
    return with_exact_split(
        filter_labelled(loans), [ROW_ID], test_share, seed, stratify_by=LABEL
    )


def balance(
    train_df: DataFrame,
    method: str,
    seed: int = DEFAULT_SEED,
    features: FeatureConfig = FeatureConfig(),
) -> TrainingSet:
    """Prepare the training set using one of ``BALANCING_METHODS``. Preprocessing is fitted before resampling."""
    if method not in BALANCING_METHODS:
        raise ValueError(
            f"Unknown balancing method {method!r}; choose from {', '.join(BALANCING_METHODS)}"
        )
    training_set = prepare_training(train_df, features, weighted=method != "none")
    if method == "oversample":
        balanced = checkpoint_dataframe(oversample(train_df, ROW_ID, seed=seed))
        key_cols = ["row_index"]
    elif method == "smote":
        imputed = training_set.encoder.fill(training_set.rows)
        synthetic = checkpoint_dataframe(
            synthesize_minority(imputed, ROW_ID, features.measures, seed=seed)
        )
        balanced = imputed.unionByName(synthetic, allowMissingColumns=True)
        key_cols = [ROW_ID, "synthetic_no"]
    else:
        return training_set
    return replace(
        training_set, rows=balanced, key=key_cols, sizes=class_sizes(balanced)
    )


def _evaluate_and_save(
    model: PipelineModel, split_df: DataFrame, model_path: str, *, keep_inputs: bool
) -> TrainingRun:
    spark = split_df.sparkSession
    sorted_df = sort_for_scoring(model, ensure_min_partitions(split_df))
    scores = checkpoint_dataframe(
        score(model, sorted_df).drop(*([] if keep_inputs else input_names(model)))
    )
    test_scores = filter_split(scores, TEST).withColumnRenamed(LABEL, "label")
    version, (auc_metrics,), *_ = run_concurrently(
        spark,
        lambda: ModelRegistry(spark, model_path).save(model),
        lambda: log_table("curve_areas", curve_areas(test_scores)),
        lambda: log_table("confusion_matrix", confusion_cells(test_scores)),
        lambda: log_table("classification_report", class_report(test_scores)),
    )
    return TrainingRun(version, scores, auc_metrics.roc_auc)


def run_training(
    spark: SparkSession,
    staged_path: str,
    model_path: str,
    method: str = "weights",
    settings: ForestSettings = LARGE_FOREST,
    *,
    test_share: float = TEST_SHARE,
    file_format: str = "parquet",
    dialect: CsvDialect = CsvDialect(),
    features: FeatureConfig = FeatureConfig(),
    score_train: bool = True,
) -> TrainingRun:
    """Make a stratified split, balance only the training set, then fit, evaluate and save a random forest.

    If ``score_train`` is false, only the test set is scored, which is enough for the logged metrics.
    """
    loans = read_staged_loans(spark, staged_path, file_format, features, dialect)
    with log_stage("split"):
        split_df = with_stratified_split(loans, test_share, settings.seed)
    with log_stage("balance", method=method):
        training_set = balance(
            filter_split(split_df, TRAIN), method, settings.seed, features
        )
    with log_stage("fit", **asdict(settings)):
        model = training_set.fit(settings)
    return _evaluate_and_save(
        model,
        split_df if score_train else filter_split(split_df, TEST),
        model_path,
        keep_inputs=False,
    )


def run_training_balanced_first(
    spark: SparkSession,
    staged_path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
    *,
    stratify: bool = False,
    weighted: bool = False,
    test_share: float = TEST_SHARE,
    file_format: str = "parquet",
    dialect: CsvDialect = CsvDialect(),
    features: FeatureConfig = FeatureConfig(),
) -> TrainingRun:
    """Oversample defaults before an optionally stratified split, then fit, evaluate and save the model.

    Copies of a loan leak across the train/test split, which inflates the test metrics. To avoid this
    leakage, use ``run_training`` with the method "oversample".
    """
    loans = read_staged_loans(spark, staged_path, file_format, features, dialect)
    with log_stage("balance", method="oversample"):
        balanced = checkpoint_dataframe(oversample(loans, ROW_ID, seed=settings.seed))
        log_event("class_sizes", before=class_sizes(loans), after=class_sizes(balanced))
    with log_stage("split"):
        split_df = with_exact_split(
            balanced,
            ["row_index"],
            test_share,
            settings.seed,
            LABEL if stratify else None,
        )
    with log_stage("fit", **asdict(settings)):
        model = prepare_training(
            filter_split(split_df, TRAIN),
            features,
            weighted=weighted,
            key=["row_index"],
        ).fit(settings)
    return _evaluate_and_save(model, split_df, model_path, keep_inputs=True)


def export_cleaned_csv(
    loans: DataFrame,
    path: str,
    files: int | None = None,
    measures: Sequence[str] = MEASURES,
) -> CsvDialect:
    """Clean ``loans`` and write the features and label as CSV, without a key. Non-finite measures become null.

    Returns the dialect for reading the output. Files are splittable unless a purpose contains a newline.
    """
    finite_cols = [
        F.when(is_finite(column(name)), column(name)).alias(name) for name in measures
    ]
    observation = Observation()
    multiline_count = F.count_if(F.col(PURPOSE).contains("\n")).alias("line_breaks")
    cleaned = clean_loans(loans).select(PURPOSE, *finite_cols, LABEL)
    write_files(
        (cleaned.repartition(files) if files else cleaned).observe(
            observation, multiline_count
        ),
        path,
        "csv",
    )
    log_event("cleaned_csv_exported", path=path, **observation.get)
    return CsvDialect(multi_line=observation.get["line_breaks"] > 0)


def stage_training_loans(raw_loans: DataFrame, staged_path: str) -> None:
    """Clean loans and write them as Parquet, with a deterministic ``row_id`` based on their contents."""
    cleaned = checkpoint_dataframe(clean_loans(raw_loans))
    write_files(with_random_index(cleaned, cleaned.columns, name=ROW_ID), staged_path)


def run_csv_to_model(
    spark: SparkSession,
    input_path: str,
    staged_path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
    *,
    schema: StructType = LOAN_RECORD_SCHEMA,
    dialect: CsvDialect = CsvDialect(),
    features: FeatureConfig = FeatureConfig(),
) -> TrainingRun:
    """Clean and stage the CSV input, then train a class-weighted random forest on it."""
    with log_stage("stage", path=staged_path):
        stage_training_loans(
            read_delivery(spark, input_path, schema, dialect), staged_path
        )
    return run_training(
        spark, staged_path, model_path, "weights", settings, features=features
    )


def export_training_data(
    loans: DataFrame,
    output_path: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> dict[str, str]:
    """Write stratified train and test sets as CSV under ``training_data``, and return their paths."""
    split_df = with_stratified_split(loans, test_share, seed)
    split_paths = {
        split_name: join_path(output_path, "training_data", split_name)
        for split_name in (TRAIN, TEST)
    }
    for split_name, path in split_paths.items():
        write_files(filter_split(split_df, split_name).drop("side"), path, "csv")
    log_event("training_data_exported", **split_paths)
    return split_paths
