"""Data profiling, data quality checks and run metrics."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.cleaning import filter_valid_category
from tabrisk.operators.conversion import audit_conversion
from tabrisk.operators.ordering import first_rows
from tabrisk.operators.profiling import (
    approximate_quartiles,
    column_overview,
    count_values,
    describe,
)
from tabrisk.operators.quality import check_deliveries
from tabrisk.plans.gates import run_quality_gate
from tabrisk.plans.loan_etl import run_measured_cleaning
from tabrisk.queries.common import create_report_df
from tabrisk.schemas import LABEL, LOAN_RECORD_SCHEMA, MEASURES, PURPOSE, RATE, ROW_ID
from tabrisk.sources.archive import is_record
from tabrisk.sources.delimited import parse_records
from tabrisk.sources.tables import load_table
from tabrisk.workspace import new_folder_path

NUMERIC_FIELDS = (*MEASURES, LABEL)
COUNTED_COLUMNS = (PURPOSE, LABEL, "broker_id")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five appraisals by row ID."""
    return first_rows(load_table(spark, data_dir, "appraisals"), [ROW_ID])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the raw feed's numeric columns."""
    return describe(load_table(spark, data_dir, "loans"), NUMERIC_FIELDS)


def quartiles_by_purpose_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure in the raw feed, grouped by purpose."""
    loans = filter_valid_category(load_table(spark, data_dir, "loans"))
    return approximate_quartiles(loans, [PURPOSE], MEASURES)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw feed's columns with their data types and null rates."""
    return column_overview(load_table(spark, data_dir, "loans"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for the raw feed's purpose, label and broker columns."""
    return count_values(load_table(spark, data_dir, "loans"), COUNTED_COLUMNS)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw feed's row count and null rates, then write and return the results."""
    return run_quality_gate(
        load_table(spark, data_dir, "loans"), new_folder_path(spark, "quality")
    )


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count and null rates of each delivered CSV file to identify bad files."""
    lines = load_table(spark, data_dir, "loan_csv_lines")
    return check_deliveries(
        parse_records(lines, "line_text", LOAN_RECORD_SCHEMA), is_record()
    )


def conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blanks, plain numbers, percentages and unparseable values in each manually entered numeric field."""
    return audit_conversion(
        load_table(spark, data_dir, "loan_intake"), LOAN_RECORD_SCHEMA, [RATE]
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned loans and return the run's row counts, default rate and duration."""
    metrics = run_measured_cleaning(
        load_table(spark, data_dir, "loans"), new_folder_path(spark, "cleaned")
    )
    return create_report_df(
        spark,
        [list(metrics.values())],
        """rows_read bigint, empty_rows bigint, repeated_rows bigint, no_purpose_rows bigint,
           rows_written bigint, default_rate double, duration_seconds double""",
    )
