"""Cleaning and type conversion queries for the loan feeds."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.cleaning import (
    clean_loans_basic,
    clean_loans,
    drop_incomplete,
    fill_missing,
    deduplicate_latest,
)
from tabrisk.operators.conversion import cast_text_columns
from tabrisk.queries.common import load_cleaned_loans
from tabrisk.schemas import LOAN_FIELDS, LOAN_RECORD_SCHEMA, RATE
from tabrisk.sources.tables import load_table

ESSENTIAL_COLUMNS = ("id", "purpose", "installment", "int_rate", "not_fully_paid")
MEASURE_DEFAULTS = {
    "installment": 300,
    "log_annual_inc": 11,
    "int_rate": 0.12,
    "dti": 0,
    "fico": 700,
    "revol_util": 0,
}


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct loans that have a purpose, leaving string values unchanged."""
    return clean_loans_basic(load_table(spark, data_dir, "loans"))


def clean_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct loans that have a valid purpose, with that purpose normalised."""
    return load_cleaned_loans(spark, data_dir)


def clean_merge_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust cleaning and deduplicate rows that differ only in spelling, making the cleaning idempotent."""
    return clean_loans(load_table(spark, data_dir, "loans"), merge_spellings=True)


def dedup_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each loan ID."""
    return deduplicate_latest(load_table(spark, data_dir, "loans"), "id", "updated_at")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loans with a missing value in any required column, and select the nine loan fields."""
    return drop_incomplete(
        load_table(spark, data_dir, "loans"), ESSENTIAL_COLUMNS
    ).select(*LOAN_FIELDS)


def fill_numeric_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with constants, returning the nine loan fields and a count of imputed values."""
    return fill_missing(
        load_table(spark, data_dir, "loans").select(*LOAN_FIELDS), MEASURE_DEFAULTS
    )


def cast_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fields of manually entered loans, converting percentage rates to fractions."""
    return cast_text_columns(
        load_table(spark, data_dir, "loan_intake"), LOAN_RECORD_SCHEMA, [RATE]
    )
