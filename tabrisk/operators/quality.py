"""Data-quality checks on a whole feed and on each delivered file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import explode_records
from tabrisk.functions.dates import utc_date
from tabrisk.functions.numeric import is_missing
from tabrisk.functions.text import is_populated, normalize_text
from tabrisk.schemas import LABEL, PURPOSE


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum row count for a feed and maximum null rate for any checked column."""

    min_rows: int = 1000
    max_null_share: float = 0.02


def check_quality(
    df: DataFrame,
    columns: Sequence[str],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Run the row count and null rate checks in one pass and return one row per check.

    NaN counts as null. An empty table has undefined null rates and fails.
    """
    row_count = F.count("*")

    def build_check(
        name: str, observed: Column, threshold: float, passed: Column
    ) -> dict[str, object]:
        return {
            "check_name": name,
            "observed": observed,
            "threshold": float(threshold),
            "passed": passed.eqNullSafe(True),
        }

    checks = [
        build_check(
            "row_count",
            row_count.cast("double"),
            thresholds.min_rows,
            row_count >= thresholds.min_rows,
        )
    ]
    for name in columns:
        null_rate = F.try_divide(F.count_if(is_missing(df.schema[name])), row_count)
        within_threshold = null_rate <= thresholds.max_null_share
        checks.append(
            build_check(
                f"null_share_{name}",
                null_rate,
                thresholds.max_null_share,
                within_threshold,
            )
        )
    return df.select(explode_records(checks))


def check_deliveries(
    lines: DataFrame, is_record: Column, max_missing_rate: float = 0.2
) -> DataFrame:
    """Check the record count and the missing purpose and label rates for each ``file_name``.

    ``lines`` holds every parsed line, and ``is_record`` distinguishes records from headers and blank lines,
    so a file without records still appears in the result and fails.
    """
    record_count = F.count_if(is_record)
    missing_purpose_rate = F.try_divide(
        F.count_if(is_record & ~is_populated(normalize_text(F.col(PURPOSE)))),
        record_count,
    )
    missing_label_rate = F.try_divide(
        F.count_if(is_record & F.col(LABEL).isNull()), record_count
    )
    return lines.groupBy("file_name").agg(
        record_count.alias("record_count"),
        missing_purpose_rate.alias("no_purpose_share"),
        missing_label_rate.alias("no_label_share"),
        (
            (record_count > 0)
            & (missing_purpose_rate <= max_missing_rate)
            & (missing_label_rate <= max_missing_rate)
        ).alias("passed"),
    )


def daily_feed_metrics(loans: DataFrame) -> DataFrame:
    """Compute the raw feed's row count, null rates and default rate per UTC update date. Supports streaming."""
    row_count = F.count("*")
    return (
        loans.filter(F.col("updated_at").isNotNull())
        .groupBy(utc_date(F.col("updated_at")).alias("feed_day"))
        .agg(
            row_count.alias("row_count"),
            (F.count_if(F.col(PURPOSE).isNull()) / row_count).alias(
                "null_purpose_share"
            ),
            (F.count_if(F.col(LABEL).isNull()) / row_count).alias("null_label_share"),
            (F.sum(LABEL) / row_count).alias("default_rate"),
        )
    )
