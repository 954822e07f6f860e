"""Readers for files and folders in the supported formats."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.folders import require_path
from tabrisk.formats import get_read_options, require_format
from tabrisk.functions.columns import column
from tabrisk.operators.conversion import cast_text_columns, infer_schema
from tabrisk.schemas import as_text
from tabrisk.session import temporary_settings
from tabrisk.sources.delimited import (
    CsvDialect,
    multi_line_fields,
    multi_line_scan_schema,
    parse_lines,
    parse_records,
)
from tabrisk.sources.lines import (
    LINE_SCHEMA,
    LINE_OPTIONS,
    read_first_line,
    mark_first_lines,
)

_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# Roughly the amount of CSV a task can parse in the time it takes to open a file on remote storage.
_CSV_OPEN_COST = "128k"


class LayoutError(ValueError):
    """Raised when input files do not match the expected layout."""


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost so that CSV scans run in the context pack many small files per task.

    Spark adds a default open cost of 4 MB per file, so each task reads only a few small files. The maximum
    partition size still applies, and an open cost already set on the session is preserved.
    """
    return temporary_settings(
        spark, {_OPEN_COST_SETTING: spark.conf.get(_OPEN_COST_SETTING, _CSV_OPEN_COST)}
    )


def _scan(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | None,
    options: Mapping[str, str],
) -> DataFrame:
    try:
        return spark.read.load(require_path(path), file_format, schema, **options)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There is no input at {path}") from error
        raise


def _scan_lines(spark: SparkSession, path: str, dialect: CsvDialect) -> DataFrame:
    return _scan(spark, path, "text", LINE_SCHEMA, {**LINE_OPTIONS, **dialect.options})


def read_csv_text(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read CSV files as string columns, named by position from ``schema`` or, if omitted, from the header.

    Records end in LF or CRLF. Lines that are empty or all spaces are skipped.
    """
    text_schema = as_text(
        schema or _scan(spark, path, "csv", None, dialect.file_options()).schema
    )
    if dialect.multi_line:
        scan_df = _scan(
            spark,
            path,
            "csv",
            multi_line_scan_schema(text_schema),
            dialect.file_options(),
        )
        return multi_line_fields(scan_df, text_schema, dialect)
    lines_df = mark_first_lines(
        _scan_lines(spark, path, dialect), dialect.options.get("encoding")
    )
    return parse_lines(lines_df, text_schema, dialect)


def require_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: CsvDialect = CsvDialect(),
) -> None:
    """Raise ``LayoutError`` if no CSV header has at least as many fields as ``schema``.

    Such files use a different delimiter or layout and would be read as rows of nulls. The remaining headers
    are scanned only if the first one fails the check.
    """

    def has_valid_header(headers_df: DataFrame) -> bool:
        parsed_df = parse_records(
            headers_df.toDF("_header"), "_header", as_text(schema), dialect
        )
        return parsed_df.agg(F.count(column(schema.names[-1]))).first()[0] > 0

    scan_df = _scan_lines(spark, path, dialect)
    encoding = dialect.options.get("encoding")
    header = read_first_line(scan_df, encoding)
    if header is None:
        raise FileNotFoundError(f"There are no files with content at {path}")
    if has_valid_header(spark.range(1, numPartitions=1).select(F.lit(header))):
        return
    if not has_valid_header(
        mark_first_lines(scan_df, encoding).filter("is_first").select("line")
    ):
        raise LayoutError(
            f"No header at {path} splits into {len(schema)} fields at {dialect.separator!r}"
        )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    dialect: CsvDialect = CsvDialect(),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read input files, passing ``options`` through to the Spark reader.

    CSV files must have a header, and ``schema`` is applied by position. Without a schema, ``infer_types``
    must be set explicitly because inference requires a full scan. Malformed records never fail the read;
    unparseable fields become null.
    """
    if require_format(file_format) != "csv":
        return _scan(spark, path, file_format, schema, options or {})
    if schema is None and not infer_types:
        raise ValueError("CSV input needs a schema, or infer_types=True")
    text_df = read_csv_text(
        spark,
        path,
        schema,
        replace(dialect, options={**dialect.options, **(options or {})}),
    )
    return cast_text_columns(
        text_df, infer_schema(text_df) if schema is None else schema
    )


def read_written_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the output of ``write_files`` so that all values round-trip unchanged."""
    if schema is None and require_format(file_format) in ("csv", "json"):
        raise ValueError(
            f"{file_format} files do not record their types; pass the schema"
        )
    return _scan(spark, path, file_format, schema, get_read_options(file_format))
