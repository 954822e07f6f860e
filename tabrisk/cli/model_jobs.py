"""Subcommands for model training, selection and scoring."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabrisk.cli.options import (
    DIALECT_OPTIONS,
    FORMAT,
    INPUT,
    MODELS,
    OUTPUT,
    READ_OPTIONS,
    SCHEMA,
    VERSION,
    CommandRegistry,
    Option,
    dialect_from_args,
    schema_from_args,
    read_input,
)
from tabrisk.events import log_table
from tabrisk.models.categories import CategoricalFeature
from tabrisk.models.features import FeatureConfig
from tabrisk.models.forest import ForestSettings
from tabrisk.models.registry import ModelRegistry
from tabrisk.models.tuning import grid_settings, random_settings
from tabrisk.plans import model_selection, promotion, regression, scoring, training
from tabrisk.schemas import (
    APPLICATION_SCHEMA,
    LOAN_FEED_SCHEMA,
    LOAN_RECORD_SCHEMA,
    MEASURES,
)
from tabrisk.sources.model_input import read_model_input

commands = CommandRegistry()


def _parse_category(text: str) -> CategoricalFeature:
    name, encoding, *encoding_params = text.split(":")
    return CategoricalFeature(name, encoding, *map(float, encoding_params))


_OVERSAMPLE_FIRST = "oversample-first"
_STAGED_READ_OPTIONS = (FORMAT, *DIALECT_OPTIONS)
_FEATURE_OPTIONS = (
    Option(
        "--measures", "the numeric columns to learn from", nargs="+", default=MEASURES
    ),
    Option(
        "--categories",
        "columns to encode by rate or indicators, as in broker_id:rate purpose:indicators:0.01",
        nargs="+",
        type=_parse_category,
        metavar="COLUMN:ENCODING[:MIN_SHARE[:SMOOTHING]]",
    ),
    Option(
        "--max-purposes",
        "the most purposes with dense indicators",
        type=int,
        default=FeatureConfig.max_purposes,
    ),
)
_TEST_FRACTION = Option(
    "--test-share",
    "share of the rows held out",
    type=float,
    default=training.TEST_SHARE,
)
_TARGET = Option("--target", "the column to predict", default=regression.TARGET)
_FOREST_OPTIONS = (
    Option(
        "--trees", "number of trees", type=int, default=training.LARGE_FOREST.num_trees
    ),
    Option(
        "--depth",
        "greatest depth of a tree",
        type=int,
        default=ForestSettings.max_depth,
    ),
    Option(
        "--seed",
        "for the split, the balancing and the trees",
        type=int,
        default=ForestSettings.seed,
    ),
)


def _get_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(max_depth=args.depth, num_trees=args.trees, seed=args.seed)


def _get_features(args: Namespace) -> FeatureConfig:
    return FeatureConfig(args.measures, args.categories or (), args.max_purposes)


def _read_staged_loans(spark: SparkSession, args: Namespace) -> DataFrame:
    return training.read_staged_loans(
        spark, args.input, args.format, _get_features(args), dialect_from_args(args)
    )


@commands.add(
    "train",
    INPUT,
    MODELS,
    *_STAGED_READ_OPTIONS,
    *_FEATURE_OPTIONS,
    _TEST_FRACTION,
    *_FOREST_OPTIONS,
    Option(
        "--balancing",
        f"remedy for rare defaults; {_OVERSAMPLE_FIRST} precedes the split and flatters the test figures",
        choices=[*training.BALANCING_METHODS, _OVERSAMPLE_FIRST],
        default="weights",
    ),
    Option(
        "--stratify",
        f"with {_OVERSAMPLE_FIRST}, split by class, as the other remedies do",
        action="store_true",
    ),
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a default prediction model from staged loans."""
    train_kwargs = {
        "settings": _get_forest_settings(args),
        "test_share": args.test_share,
        "file_format": args.format,
        "dialect": dialect_from_args(args),
        "features": _get_features(args),
    }
    if args.balancing == _OVERSAMPLE_FIRST:
        training.run_training_balanced_first(
            spark, args.input, args.models, stratify=args.stratify, **train_kwargs
        )
    else:
        training.run_training(
            spark, args.input, args.models, args.balancing, **train_kwargs
        )


@commands.add(
    "retrain",
    INPUT,
    MODELS,
    *READ_OPTIONS,
    *_FEATURE_OPTIONS,
    *_FOREST_OPTIONS,
    Option(
        "--train-before",
        "learn from loans issued before this day",
        type=date.fromisoformat,
        required=True,
    ),
    Option(
        "--judge-from",
        "judge on loans issued from this day on, if it is a later one",
        type=date.fromisoformat,
    ),
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on a loan feed and promote the new model only if it outperforms the current one on later loans."""
    feed_df = read_input(spark, args, LOAN_FEED_SCHEMA)
    cutoffs = (args.train_before, args.judge_from or args.train_before)
    promotion.run_retraining(
        feed_df, args.models, *cutoffs, _get_forest_settings(args), _get_features(args)
    )


@commands.add(
    "promote", MODELS, Option("version", "the version to use from now on", type=int)
)
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Promote a saved model version, for example to roll back to an earlier one."""
    ModelRegistry(spark, args.models).promote(args.version)


@commands.add(
    "export-cleaned",
    INPUT,
    OUTPUT,
    *READ_OPTIONS,
    Option("--files", "the number of files", type=int),
)
def _export_cleaned(spark: SparkSession, args: Namespace) -> None:
    """Clean a loan feed and export the purpose, numeric features and label as CSV for training."""
    training.export_cleaned_csv(
        read_input(spark, args, LOAN_FEED_SCHEMA), args.output, args.files
    )


@commands.add(
    "csv-to-model",
    INPUT,
    Option("staging", "folder for the cleaned loans"),
    MODELS,
    SCHEMA,
    *DIALECT_OPTIONS,
    *_FEATURE_OPTIONS,
    *_FOREST_OPTIONS,
)
def _csv_to_model(spark: SparkSession, args: Namespace) -> None:
    """Clean and stage loan CSV files, then train and save a default prediction model."""
    paths = (args.input, args.staging, args.models)
    features = _get_features(args)
    read_kwargs = {
        "schema": schema_from_args(args, LOAN_RECORD_SCHEMA),
        "dialect": dialect_from_args(args),
    }
    training.run_csv_to_model(
        spark, *paths, _get_forest_settings(args), features=features, **read_kwargs
    )


@commands.add(
    "compare-balancing",
    INPUT,
    *_STAGED_READ_OPTIONS,
    *_FEATURE_OPTIONS,
    _TEST_FRACTION,
    *_FOREST_OPTIONS,
)
def _compare_balancing(spark: SparkSession, args: Namespace) -> None:
    """Log metrics for each class balancing method on the same train/test split of staged loans."""
    loans_df = _read_staged_loans(spark, args)
    settings = _get_forest_settings(args)
    metrics_df = model_selection.compare_balancing_methods(
        loans_df, settings, args.test_share, _get_features(args)
    )
    log_table("balancing_methods", metrics_df)


@commands.add(
    "tune",
    INPUT,
    MODELS,
    *_STAGED_READ_OPTIONS,
    *_FEATURE_OPTIONS,
    Option("--depths", "depths to try", nargs="+", type=int, default=[4, 8]),
    Option("--trees", "numbers of trees to try", nargs="+", type=int, default=[20, 50]),
    Option(
        "--leaf-rows", "smallest leaf sizes to try", nargs="+", type=int, default=[1]
    ),
    Option("--folds", "number of folds", type=int, default=3),
    Option("--trials", "try this many random settings instead of all", type=int),
)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate random forest hyperparameters on staged loans and save the best model."""
    search_space = {
        "max_depth": args.depths,
        "num_trees": args.trees,
        "min_leaf_rows": args.leaf_rows,
    }
    candidates = (
        random_settings(search_space, args.trials)
        if args.trials
        else grid_settings(search_space)
    )
    loans_df = _read_staged_loans(spark, args)
    model_selection.run_search(
        loans_df, args.models, candidates, args.folds, features=_get_features(args)
    )


@commands.add("export-training", INPUT, OUTPUT, *_STAGED_READ_OPTIONS, _TEST_FRACTION)
def _export_training(spark: SparkSession, args: Namespace) -> None:
    """Export a stratified split of staged loans as CSV for external training."""
    loans_df = read_model_input(spark, args.input, args.format, dialect_from_args(args))
    training.export_training_data(loans_df, args.output, args.test_share)


@commands.add("score", INPUT, MODELS, OUTPUT, *READ_OPTIONS, VERSION)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score loan applications with a saved default prediction model."""
    scoring.run_scoring(
        read_input(spark, args, APPLICATION_SCHEMA),
        args.models,
        args.output,
        args.version,
    )


@commands.add(
    "regress",
    INPUT,
    MODELS,
    *_STAGED_READ_OPTIONS,
    _TARGET,
    Option(
        "--test-share",
        "share of the rows held out",
        type=float,
        default=regression.TEST_SHARE,
    ),
)
def _train_regression(spark: SparkSession, args: Namespace) -> None:
    """Profile a numeric table, then fit, evaluate and save a linear regression model."""
    train_kwargs = {
        "dialect": dialect_from_args(args),
        "target": args.target,
        "test_share": args.test_share,
    }
    regression.run_regression(
        spark, args.input, args.models, args.format, **train_kwargs
    )


@commands.add("predict", INPUT, MODELS, OUTPUT, *_STAGED_READ_OPTIONS, _TARGET, VERSION)
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Predict missing target values with a saved linear regression model."""
    df = read_model_input(spark, args.input, args.format, dialect_from_args(args))
    regression.run_valuation(df, args.models, args.output, args.target, args.version)
