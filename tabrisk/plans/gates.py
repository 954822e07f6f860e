"""Quality gate and quarantine jobs that stop bad data from propagating downstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.events import log_event
from tabrisk.operators.quality import QualityThresholds, check_quality
from tabrisk.schemas import LOAN_FIELDS, LOAN_RECORD_SCHEMA
from tabrisk.sinks.files import write_files
from tabrisk.sources.archive import is_record
from tabrisk.sources.delimited import validate_records
from tabrisk.sources.files import read_written_files
from tabrisk.workspace import stage_as_parquet

_QUARANTINE_COLUMNS = ("file_name", "line_no", "line_text", "reason", "bad_field")


class QualityError(RuntimeError):
    """Raised when a feed fails enforced data-quality checks."""


def run_quality_gate(
    df: DataFrame,
    results_path: str,
    columns: Sequence[str] = LOAN_FIELDS,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    enforce: bool = False,
) -> DataFrame:
    """Run quality checks and write the results, then raise ``QualityError`` on failure if ``enforce`` is set."""
    checks = check_quality(df, columns, thresholds)
    write_files(checks, results_path)
    results = read_written_files(df.sparkSession, results_path, schema=checks.schema)
    failed_checks = [
        check.check_name for check in results.filter(~F.col("passed")).collect()
    ]
    log_event("quality_checked", path=results_path, failed=failed_checks)
    if enforce and failed_checks:
        raise QualityError(f"Failed checks: {', '.join(failed_checks)}")
    return results


def run_quarantine(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid archived CSV lines as typed loans and quarantine the rest with their location and rejection reason.

    Every line is parsed once. Returns the quarantined lines, read back from ``quarantine_path``.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = validate_records(
        lines.filter(is_record()), "line_text", LOAN_RECORD_SCHEMA
    )
    with stage_as_parquet(
        validated.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    ) as records:
        quarantined = records.filter(is_rejected).select(*_QUARANTINE_COLUMNS)
        write_files(records.filter(~is_rejected).select(*LOAN_FIELDS), accepted_path)
        write_files(quarantined, quarantine_path)
    return read_written_files(
        lines.sparkSession, quarantine_path, schema=quarantined.schema
    )
