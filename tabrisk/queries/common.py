"""Shared input loaders and result helpers for queries."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabrisk.operators.cleaning import clean_loans
from tabrisk.sources.archive import restore_csv_files
from tabrisk.sources.tables import load_table
from tabrisk.workspace import new_folder_path, scratch_folder


def load_cleaned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loan feed and apply robust cleaning."""
    return clean_loans(load_table(spark, data_dir, "loans"))


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived loan deliveries as CSV files in a new directory, and return its path."""
    path = new_folder_path(spark, "deliveries")
    restore_csv_files(load_table(spark, data_dir, "loan_csv_lines"), path)
    return path


@contextmanager
def temporary_deliveries(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the same files as ``restore_deliveries``, but delete them when the context exits."""
    with scratch_folder(spark, "deliveries") as path:
        restore_csv_files(load_table(spark, data_dir, "loan_csv_lines"), path)
        yield path


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's summary rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
