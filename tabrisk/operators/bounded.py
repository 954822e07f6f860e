"""Size guards for collecting results to the driver and repartitioning small inputs."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def collect_at_most(df: DataFrame, limit: int, error_message: str) -> list[Row]:
    """Collect ``df``, or raise ``ValueError`` with ``error_message`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(error_message)
    return rows


def ensure_min_partitions(df: DataFrame, at_least: int | None = None) -> DataFrame:
    """Ensure ``df`` has ``at_least`` partitions or more, defaulting to one per core.

    Use before expensive per-row work. Spark splits a small input into up to one partition per core, but
    Parquet splits only at row group boundaries, so partitions may be empty. An input with too few or empty
    partitions is repartitioned, which is cheap at that size. Any other input is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    min_partitions = at_least or num_cores
    if num_partitions < min_partitions:
        return df.repartition(min_partitions)
    if (
        1 < num_partitions <= num_cores
        and df.select(F.spark_partition_id()).distinct().count() < num_partitions
    ):
        return df.repartition(num_partitions)
    return df
