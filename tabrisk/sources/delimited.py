"""CSV parsing for input files and DataFrame string columns.

Fields are parsed as strings and then cast strictly, so an invalid value nulls only that field and all read
paths give the same result. Empty and missing fields are null; extra fields are ignored.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.functions.columns import column
from tabrisk.functions.text import is_blank, parse_as
from tabrisk.operators.conversion import cast_text_columns
from tabrisk.schemas import TEXT, as_text

_MISCOUNTED, _RAW = "_miscounted", "_raw"
# Each multi-line file allocates its own parser buffer (2 MB by default). The buffer does not limit record length.
_READ_BUFFER_CHARS = 16_384


@dataclass(frozen=True)
class CsvDialect:
    """CSV format settings for a source. Quotes are escaped by doubling; backslashes are literal.

    ``multi_line`` allows line breaks in quoted fields. It makes files non-splittable, so leave it off
    unless records span lines. ``options`` holds additional Spark reader options, such as ``encoding``,
    ``nullValue`` or ``pathGlobFilter``.
    """

    separator: str = ","
    quote: str = '"'
    multi_line: bool = False
    options: Mapping[str, str] = field(default_factory=dict, hash=False)

    def field_options(self) -> dict[str, str]:
        """Return the options for parsing a single record into fields."""
        return {
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.quote,
            **self.options,
        }

    def file_options(self) -> dict[str, str]:
        """Return the Spark reader options for multi-line CSV files with a header.

        ``lineSep`` is set explicitly because auto-detection would also normalize line breaks in quoted fields.
        """
        read_options = {
            "header": "true",
            "multiLine": "true",
            "lineSep": "\n",
            "columnNameOfCorruptRecord": _RAW,
        }
        return {
            "inputBufferSize": str(_READ_BUFFER_CHARS),
            **self.field_options(),
            **read_options,
        }

    def record_pattern(self) -> str:
        """Return a regex whose first group captures the next record, excluding its line terminator."""
        separator = re.escape(self.separator)
        quote = re.escape(self.quote)
        quoted_pattern = f"(?:{quote}[^{quote}]*+{quote})*+" if self.multi_line else ""
        field_pattern = rf"{quoted_pattern}(?:[^{separator}\r\n]++|\r(?!\n))*+"
        return rf"({field_pattern}(?:{separator}{field_pattern})*+)(?:\r?\n|\z)"


def _parse_fields(record: Column, schema: StructType, dialect: CsvDialect) -> Column:
    """Parse a record into string columns, plus a corrupt-record column that is set on a field count mismatch.

    Using a generator expression ensures each record is parsed once. Catalyst would inline a plain projection
    into every downstream filter, repeating the parsing.
    """
    parse_schema = as_text(schema).add(_MISCOUNTED, TEXT)
    options = {**dialect.field_options(), "columnNameOfCorruptRecord": _MISCOUNTED}
    return F.inline(F.array(F.from_csv(record, parse_schema.toDDL(), options)))


def parse_records(
    df: DataFrame,
    record_col: str,
    schema: StructType,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Parse the CSV records in ``record_col`` and add their fields to ``df`` as typed columns."""
    parsed_df = df.select("*", _parse_fields(column(record_col), schema, dialect))
    return cast_text_columns(parsed_df.drop(_MISCOUNTED), schema)


def parse_lines(
    lines_df: DataFrame, schema: StructType, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Parse the output of ``mark_first_lines`` into typed columns, skipping headers and blank lines."""
    records_df = lines_df.filter(~F.col("is_first") & ~is_blank(F.col("line"))).select(
        F.col("line").alias("_record")
    )
    return parse_records(records_df, "_record", schema, dialect).drop("_record")


def multi_line_scan_schema(schema: StructType) -> StructType:
    """Return the schema to use with ``file_options``. An extra field forces Spark to expose each record's raw text."""
    return as_text(schema).add("_spare", TEXT).add(_RAW, TEXT)


def multi_line_fields(
    scan_df: DataFrame, schema: StructType, dialect: CsvDialect
) -> DataFrame:
    """Extract string fields from a scan that uses ``multi_line_scan_schema``, handling LF and CRLF endings.

    The scan leaves the CR of a CRLF in the last field and treats a line of spaces as a record. Both cases
    are corrected using the raw record text, which has no line terminator.
    """
    fields = list(map(column, schema.names))
    raw_record = F.col(_RAW)
    needs_reparse = raw_record.isNotNull() & F.array_contains(
        F.array(*[col.endswith("\r") for col in fields]), True
    )
    reparsed = F.from_csv(raw_record, as_text(schema).toDDL(), dialect.field_options())
    records_df = scan_df.filter(raw_record.isNull() | ~is_blank(raw_record))
    return records_df.select(
        F.inline(F.array(F.when(needs_reparse, reparsed).otherwise(F.struct(*fields))))
    )


def validate_records(
    df: DataFrame,
    record_col: str,
    schema: StructType,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Parse records like ``parse_records`` and add validation result columns.

    ``reason`` is null for a valid record, "field_count" if there are too few or too many fields, and
    "bad_number" if a field cannot be parsed. ``bad_field`` names the first unparseable field.
    """
    parsed_df = df.select("*", _parse_fields(column(record_col), schema, dialect))
    parse_errors = [
        F.when(
            column(f.name).isNotNull() & parse_as(column(f.name), f.dataType).isNull(),
            f.name,
        )
        for f in schema
    ]
    count_mismatch = F.col(_MISCOUNTED).isNotNull()
    reason = F.when(count_mismatch, "field_count").when(
        F.col("bad_field").isNotNull(), "bad_number"
    )
    flagged_df = parsed_df.withColumn(
        "bad_field", F.when(~count_mismatch, F.coalesce(*parse_errors))
    )
    return cast_text_columns(
        flagged_df.withColumn("reason", reason).drop(_MISCOUNTED), schema
    )


def parse_files(
    files_df: DataFrame,
    text_col: str,
    schema: StructType,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Parse CSV files stored one per row in ``text_col`` into one typed row per record, skipping headers.

    Records end in LF or CRLF, and blank lines are skipped. Line breaks in quoted fields are preserved.
    The other columns of ``files_df`` are repeated for each record.
    """
    records = F.regexp_extract_all(column(text_col), F.lit(dialect.record_pattern()), 1)
    exploded_df = files_df.select(
        "*", F.posexplode(records).alias("_record_no", "_record")
    ).drop(text_col)
    records_df = exploded_df.filter(
        (F.col("_record_no") > 0) & ~is_blank(F.col("_record"))
    )
    return parse_records(records_df, "_record", schema, dialect).drop(
        "_record_no", "_record"
    )
