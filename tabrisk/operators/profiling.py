"""Data profiling: summary statistics, column overview and value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tabrisk.functions.columns import explode_records, column
from tabrisk.functions.numeric import finite_or_null, is_missing
from tabrisk.operators.ordering import with_rank
from tabrisk.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    approximate_quantiles,
)


def _unpivot(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Cast ``columns`` to ``value_type`` and unpivot them into ``column_name`` and ``value``."""
    cast_df = df.select(
        *[column(name).cast(value_type).alias(name) for name in columns]
    )
    return cast_df.unpivot([], None, "column_name", "value")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Only finite values are included. Defaults to all numeric columns.
    """
    columns = columns or [
        f.name for f in df.schema if isinstance(f.dataType, NumericType)
    ]

    def build_stats(name: str) -> dict[str, object]:
        value = column(name)
        return {
            "column_name": name,
            "value_count": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "minimum": F.min(value),
            "maximum": F.max(value),
        }

    finite_df = df.select(
        *[finite_or_null(column(name)).alias(name) for name in columns]
    )
    summary = finite_df.select(explode_records(map(build_stats, columns)))
    quartiles = exact_quantiles(
        _unpivot(finite_df, columns, "double"), ["column_name"], "value", QUARTILES
    )
    return summary.join(quartiles, "column_name", "left").select(
        "column_name", "value_count", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def approximate_quartiles(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact count and approximate quartiles of finite values per group and column, in one pass.

    The rank error is well under 0.1%.
    """
    finite_columns = {name: finite_or_null(column(name)) for name in columns}
    estimates = approximate_quantiles(
        df, group_by, finite_columns, list(QUARTILES.values())
    )
    quartiles = [
        F.col("found.quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)
    ]
    return (
        estimates.select(
            *group_by,
            explode_records(
                {"column_name": name, "found": column(name)} for name in columns
            )
        )
        .select(*group_by, "column_name", "found.value_count", *quartiles)
        .filter(F.col("value_count") > 0)
    )


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, non-null count and null rate. NaN counts as null."""
    row_count = F.count("*")

    def profile_column(position: int, field: StructField) -> dict[str, object]:
        null_count = F.count_if(is_missing(field))
        return {
            "column_name": field.name,
            "column_no": position,
            "data_type": field.dataType.simpleString(),
            "non_null": row_count - null_count,
            "null_share": F.try_divide(null_count, row_count),
        }

    return df.select(
        explode_records(
            profile_column(position, field)
            for position, field in enumerate(df.schema, 1)
        )
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank them by descending frequency, breaking ties by string value."""
    counts = (
        _unpivot(df, columns, "string")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("value_text"))
        .agg(F.count("*").alias("row_count"))
    )
    return with_rank(
        counts, ["column_name"], [-F.col("row_count"), "value_text"], "value_rank"
    )
