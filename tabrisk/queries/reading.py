"""File ingestion and validation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.concurrency import map_concurrently
from tabrisk.formats import FILE_FORMATS
from tabrisk.operators.bounded import ensure_min_partitions
from tabrisk.operators.cleaning import union_tables
from tabrisk.operators.conversion import infer_column_types
from tabrisk.plans.gates import run_quarantine
from tabrisk.queries.common import restore_deliveries, temporary_deliveries
from tabrisk.schemas import BRANCH_RECORD_SCHEMA, LEDGER_SCHEMA, LOAN_RECORD_SCHEMA
from tabrisk.sinks.files import write_files
from tabrisk.sources.delimited import CsvDialect, parse_files
from tabrisk.sources.files import read_written_files, read_csv_text, read_files
from tabrisk.sources.tables import load_table
from tabrisk.workspace import checkpoint_dataframe, new_folder_path

BRANCH_DIALECT = CsvDialect(separator=";", quote='"', multi_line=True)


def csv_read_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the delivered loan CSV files using an explicit schema."""
    return read_files(
        spark, restore_deliveries(spark, data_dir), "csv", LOAN_RECORD_SCHEMA
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid CSV records, quarantine the malformed ones, and return the quarantined records."""
    lines = load_table(spark, data_dir, "loan_csv_lines")
    return run_quarantine(
        lines, new_folder_path(spark, "accepted"), new_folder_path(spark, "quarantine")
    )


def csv_read_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records from the semicolon-delimited branch exports, which may contain multiline notes."""
    exports = ensure_min_partitions(
        load_table(spark, data_dir, "branch_exports"), at_least=1
    )
    return parse_files(exports, "file_text", BRANCH_RECORD_SCHEMA, BRANCH_DIALECT)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the delivered loan CSV files."""
    with temporary_deliveries(spark, data_dir) as input_path:
        return checkpoint_dataframe(
            infer_column_types(read_csv_text(spark, input_path))
        )


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger in each file format, read it back and return control totals per format."""
    ledger = load_table(spark, data_dir, "amounts")

    def compute_round_trip_totals(file_format: str) -> DataFrame:
        path = new_folder_path(spark, f"ledger-{file_format}")
        write_files(ledger, path, file_format)
        return read_written_files(spark, path, file_format, LEDGER_SCHEMA).agg(
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.col("name") != "").alias("named_rows"),
            F.coalesce(F.sum(F.length("name")), F.lit(0)).alias("name_chars"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_sum"),
        )

    totals = map_concurrently(spark, compute_round_trip_totals, FILE_FORMATS)
    return union_tables(totals, totals[0].columns)
