"""The lender's tables, stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.folders import join_path
from tabrisk.schemas import TABLE_SCHEMAS
from tabrisk.sources.files import read_files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return read_files(spark, table_path(data_dir, name), "parquet", TABLE_SCHEMAS[name])
