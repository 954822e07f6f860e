"""Shuffling, splitting and class balancing queries for the staged loans."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.balancing import (
    oversample,
    split_classes,
    synthesize_minority,
    with_class_weights,
)
from tabrisk.operators.cleaning import filter_finite, filter_labelled
from tabrisk.operators.neighbours import APPROXIMATE_RADIUS_FACTOR, nearest_neighbours
from tabrisk.operators.ordering import with_random_index
from tabrisk.operators.splitting import with_exact_split, with_folds, with_stable_split
from tabrisk.plans.training import TEST_SHARE, with_stratified_split
from tabrisk.schemas import LABEL, MEASURES, PURPOSE, ROW_ID
from tabrisk.sources.tables import load_table


def _load_staged_loans(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_table(spark, data_dir, "staged_loans").select(ROW_ID, *columns, LABEL)


def _load_finite_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite(_load_staged_loans(spark, data_dir, *MEASURES), MEASURES)


def shuffle_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the staged loans in a reproducible random order."""
    return with_random_index(_load_staged_loans(spark, data_dir, PURPOSE), [ROW_ID])


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign staged loans to train or test, with exactly 40% in the test set."""
    return with_exact_split(_load_staged_loans(spark, data_dir), [ROW_ID], TEST_SHARE)


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign labelled loans to train or test, with exactly 40% of each class in the test set."""
    return with_stratified_split(_load_staged_loans(spark, data_dir))


def split_stable_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged loans with about 40% in the test set, keeping assignments stable as the table grows."""
    return with_stable_split(_load_staged_loans(spark, data_dir), [ROW_ID], TEST_SHARE)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled loan to one of five folds, preserving class proportions."""
    return with_folds(
        filter_labelled(_load_staged_loans(spark, data_dir)),
        [ROW_ID],
        5,
        stratify_by=LABEL,
    )


def balance_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaid loans and an equal number of defaults sampled with replacement, in random order."""
    loans = _load_staged_loans(spark, data_dir, PURPOSE, *MEASURES)
    return oversample(loans, ROW_ID).select("row_index", *loans.columns)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled loan so that both classes have the same total weight."""
    return with_class_weights(_load_staged_loans(spark, data_dir))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each defaulted loan's five exact nearest neighbours within its class."""
    _, defaulted_loans = split_classes(_load_finite_measures(spark, data_dir))
    return nearest_neighbours(defaulted_loans, ROW_ID, MEASURES)


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each defaulted loan's five approximate nearest neighbours within its class, with high recall."""
    _, defaulted_loans = split_classes(_load_finite_measures(spark, data_dir))
    return nearest_neighbours(
        defaulted_loans, ROW_ID, MEASURES, reach=APPROXIMATE_RADIUS_FACTOR
    )


def smote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate enough synthetic defaults with SMOTE to balance the two classes."""
    return synthesize_minority(_load_finite_measures(spark, data_dir), ROW_ID, MEASURES)
