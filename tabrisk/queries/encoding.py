"""Feature encoding and scaling queries for the staged loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.events import log_event
from tabrisk.functions.columns import array_literal
from tabrisk.models.features import FEATURES_COL, FeatureEncoder, list_purposes
from tabrisk.operators.cleaning import filter_labelled, normalize_category
from tabrisk.operators.encoding import (
    MAX_DENSE_CATEGORIES,
    CategoryNumbering,
    TargetEncoding,
    indicator_names,
    merge_rare_categories,
    one_hot,
)
from tabrisk.operators.scaling import Standardizer
from tabrisk.plans.scoring import deduplicate_applications
from tabrisk.schemas import APPLICATION_ID, LABEL, MEASURES, PURPOSE, ROW_ID
from tabrisk.sinks.files import write_files
from tabrisk.sources.files import read_written_files
from tabrisk.sources.tables import load_table
from tabrisk.workspace import new_folder_path


def one_hot_purpose(
    spark: SparkSession, data_dir: str, max_purposes: int = MAX_DENSE_CATEGORIES
) -> DataFrame:
    """Write the staged loans with purpose one-hot encoded, and return the indicator columns as an array."""
    loans = load_table(spark, data_dir, "staged_loans")
    purposes = list_purposes(loans, max_purposes)
    encoded = one_hot(normalize_category(loans), PURPOSE, purposes)
    path = new_folder_path(spark, "one-hot")
    write_files(encoded, path)

    # Rename columns by position, because names that differ only in case are ambiguous in Spark.
    indicator_cols = [f"_slot_{index}" for index in range(len(purposes))]
    reloaded = read_written_files(spark, path, schema=encoded.schema).toDF(
        *loans.drop(PURPOSE).columns, *indicator_cols
    )
    indicators_df = reloaded.select(
        ROW_ID, F.array(*indicator_cols).cast("array<int>").alias("indicators")
    )
    names_array = array_literal(indicator_names(PURPOSE, purposes), "string")
    return indicators_df.withColumn(
        "hot_column",
        F.get(names_array, F.array_position("indicators", 1).cast("int") - 1),
    )


def one_hot_sparse_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each staged loan's broker as a sparse one-hot vector, saving the category index for reuse."""
    loans = load_table(spark, data_dir, "staged_loans").select(ROW_ID, "broker_id")
    indexer = CategoryNumbering.learn(
        loans, "broker_id", new_folder_path(spark, "broker-numbering")
    )
    return indexer.apply(loans).select(ROW_ID, "broker_id", "vector_size", "hot_index")


def rare_purposes_to_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged loan's purpose, grouping those with a frequency below 1% into "other"."""
    loans = load_table(spark, data_dir, "staged_loans").select(ROW_ID, PURPOSE)
    return merge_rare_categories(normalize_category(loans), PURPOSE, min_share=0.01)


def target_encode_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save smoothed default rates from the staged loans, then target-encode each application's broker."""
    loans = load_table(spark, data_dir, "staged_loans")
    encoder = TargetEncoding.learn(
        loans, "broker_id", LABEL, new_folder_path(spark, "broker-rates")
    )
    applications = load_table(spark, data_dir, "applications").select(
        APPLICATION_ID, "broker_id"
    )
    encoded = encoder.apply(deduplicate_applications(applications), smoothing=20)
    return encoded.select(APPLICATION_ID, "broker_id", "train_rows", "encoded")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the staged loans' measures to zero mean and unit variance, saving the scaler for reuse."""
    loans = load_table(spark, data_dir, "staged_loans").select(ROW_ID, *MEASURES)
    scaler = Standardizer.learn(loans, MEASURES)
    scaler.save(spark, new_folder_path(spark, "scaling"))
    return scaler.apply(loans)


def feature_matrix(
    spark: SparkSession, data_dir: str, max_purposes: int = MAX_DENSE_CATEGORIES
) -> DataFrame:
    """Return each labelled loan's label and feature vector, imputing missing measures with 0.

    The feature names are logged, and are stored in order in the metadata of the ``features`` column.
    """
    loans = load_table(spark, data_dir, "staged_loans")
    encoder = FeatureEncoder.of(
        dict.fromkeys(MEASURES, 0.0), list_purposes(loans, max_purposes)
    )
    log_event("feature_names", names=encoder.feature_names())
    return encoder.with_features(filter_labelled(loans)).select(
        ROW_ID, F.col(LABEL).alias("label"), FEATURES_COL
    )
