"""A loan table partitioned by issue year and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tabrisk.events import log_event
from tabrisk.functions.columns import column
from tabrisk.schemas import INT, LOAN_FEED_SCHEMA
from tabrisk.sinks.files import write_files
from tabrisk.sources.files import read_written_files
from tabrisk.workspace import stage_as_parquet

MONTH_COLUMNS = ("issue_year", "issue_month")


def with_issue_month(loans: DataFrame) -> DataFrame:
    """Add the ``issue_year`` and ``issue_month`` partition columns. Both are 0 when ``issued_on`` is null."""
    date_parts = (F.year("issued_on"), F.month("issued_on"))
    return loans.withColumns(
        {
            name: F.coalesce(part, F.lit(0))
            for name, part in zip(MONTH_COLUMNS, date_parts)
        }
    )


def in_months(months: Sequence[tuple[int, int]]) -> Column:
    """Return a partition filter matching the given (year, month) pairs."""
    year, month = map(F.col, MONTH_COLUMNS)
    return (year * 100 + month).isin([pair[0] * 100 + pair[1] for pair in months])


def write_by_month(loans: DataFrame, path: str) -> None:
    """Overwrite the whole table, partitioned by issue year and month."""
    write_files(with_issue_month(loans), path, partition_by=MONTH_COLUMNS)


def read_by_month(
    spark: SparkSession, path: str, schema: StructType = LOAN_FEED_SCHEMA
) -> DataFrame:
    """Read the table with its partition columns. Filtering on them enables partition pruning."""
    table_schema = StructType(
        [*schema, *[StructField(name, INT) for name in MONTH_COLUMNS]]
    )
    return read_written_files(spark, path, schema=table_schema)


def _filter_to_delivery_time_range(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Keep existing rows whose timestamps are null or within the incoming range. No others can be duplicates."""
    for field in incoming_df.schema:
        if isinstance(field.dataType, TimestampType):
            ts_col = column(field.name)
            min_ts, max_ts = (
                incoming_df.agg(agg_fn(ts_col)).scalar() for agg_fn in (F.min, F.max)
            )
            existing_df = existing_df.filter(
                ts_col.isNull() | ts_col.between(min_ts, max_ts)
            )
    return existing_df


def append_delivery(delivery: DataFrame, path: str) -> list[tuple[int, int]]:
    """Append incoming rows that are not already in the table, and return the delivery's (year, month) pairs.

    Only those partitions are read, only rows within the delivery's time range are shuffled, and no files are
    rewritten. Duplicate counts are preserved: a row delivered twice and stored once is appended once. The
    append is therefore idempotent, and a retry completes an interrupted write.
    """
    with stage_as_parquet(with_issue_month(delivery)) as incoming_df:
        months = sorted(
            map(tuple, incoming_df.select(*MONTH_COLUMNS).distinct().collect())
        )
        existing_df = read_by_month(
            delivery.sparkSession, path, delivery.schema
        ).filter(in_months(months))
        new_df = incoming_df.exceptAll(
            _filter_to_delivery_time_range(existing_df, incoming_df)
        )
        write_files(new_df, path, append=True, partition_by=MONTH_COLUMNS)
    log_event("delivery_applied", path=path, months=months)
    return months
