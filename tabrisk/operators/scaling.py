"""Standardization of numeric columns to mean 0 and standard deviation 1."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import explode_records, column
from tabrisk.functions.numeric import finite_or_null


@dataclass(frozen=True)
class Standardizer:
    """Standard scaler holding the mean and sample standard deviation of each column's finite values.

    A constant column has a standard deviation of 0.
    """

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def _from_table(cls, stats_df: DataFrame) -> Self:
        return cls(
            {row.column_name: (row.mean, row.deviation) for row in stats_df.collect()}
        )

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the scaler on all ``columns`` in one pass."""

        def build_stats(name: str) -> dict[str, object]:
            value = column(name)
            # Merging partial aggregates can give a constant column a tiny nonzero standard deviation.
            stddev = F.when(
                F.min(value) < F.max(value), F.stddev_samp(value)
            ).otherwise(0.0)
            return {
                "column_name": name,
                "mean": F.coalesce(F.avg(value), F.lit(0.0)),
                "deviation": stddev,
            }

        finite_df = df.select(
            *[finite_or_null(column(name)).alias(name) for name in columns]
        )
        return cls._from_table(
            finite_df.select(explode_records(map(build_stats, columns)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written to ``path`` by ``save``."""
        return cls._from_table(spark.read.parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as Parquet, one row per column. ``path`` must not already exist."""
        records = (
            {"column_name": name, "mean": mean, "deviation": stddev}
            for name, (mean, stddev) in self.moments.items()
        )
        spark.range(1, numPartitions=1).select(explode_records(records)).write.parquet(
            path
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their z-scores. Non-finite values become null; constant columns become 0."""

        def scale_column(name: str, mean: float, stddev: float) -> Column:
            value = finite_or_null(column(name))
            return (value - mean) / stddev if stddev else F.when(value.isNotNull(), 0.0)

        return df.withColumns(
            {
                name: scale_column(name, *moments)
                for name, moments in self.moments.items()
            }
        )
