"""Tests for reading source files. All file contents, including malformed ones, are synthetic."""

import csv
import io
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tabrisk.queries.reading import BRANCH_DIALECT, csv_read_multiline
from tabrisk.schemas import BRANCH_RECORD_SCHEMA, INT, LEDGER_SCHEMA, TEXT
from tabrisk.session import temporary_settings
from tabrisk.sources.delimited import CsvDialect, parse_files
from tabrisk.sources.files import (
    LayoutError,
    read_written_files,
    read_files,
    require_header,
)
from tabrisk.sources.tables import table_path
from tests.support import assert_rows, to_tuples


def branch_exports(data_dir):
    return to_tuples(pq.read_table(table_path(data_dir, "branch_exports")))


def cast_value(text, data_type):
    if not text or data_type == TEXT:
        return text or None
    if not re.fullmatch(r"[-+0-9.eE]+", text):
        return None
    try:
        number = int(text) if data_type == INT else float(text)
    except ValueError:
        return None
    return None if data_type == INT and not -(2**31) <= number < 2**31 else number


def parse_records_reference(file_name, text):
    _, *records = list(csv.reader(io.StringIO(text, newline=""), delimiter=";")) or [[]]
    for fields in records:
        if len(fields) > 1 or "".join(fields).strip(" "):
            padded = [*fields, *[""] * len(BRANCH_RECORD_SCHEMA)]
            yield (
                file_name,
                *[
                    cast_value(text, field.dataType)
                    for text, field in zip(padded, BRANCH_RECORD_SCHEMA)
                ],
            )


@pytest.mark.parametrize("folder", ["medium", "awkward", "empty"])
def test_multi_line_parsing_matches_python_csv_module(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        record
        for export in branch_exports(data_dir)
        for record in parse_records_reference(*export)
    ]
    assert_rows(csv_read_multiline(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_file_and_table_readers_match_on_branch_exports(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    for name, text in branch_exports(data_dir):
        (tmp_path / name).write_bytes(text.encode())
    df = read_files(
        spark, str(tmp_path), "csv", BRANCH_RECORD_SCHEMA, dialect=BRANCH_DIALECT
    )
    assert_rows(df, csv_read_multiline(spark, data_dir).drop("file_name"))


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize("multi_line", [False, True])
def test_file_and_table_readers_match_on_edge_case_lines(
    spark, tmp_path, ending, multi_line
):
    schema = StructType.fromDDL("a string, b string")
    dialect = CsvDialect(multi_line=multi_line)
    records = {
        '"lone\rreturn",x': ("lone\rreturn", "x"),
        'bare\rreturn,"ends in\r"': ("bare\rreturn", "ends in\r"),
        "   ": None,
        "\t": ("\t", None),
        "": None,
        " ,": (" ", None),
        '" "': (" ", None),
        "a,b": ("a", "b"),
        **({'"a\r\nb","\n  \n"': ("a\r\nb", "\n  \n")} if multi_line else {}),
        "#last, ": ("#last", " "),
    }
    text = ending.join(["a,b", *records])
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = list(filter(None, records.values()))
    assert_rows(
        read_files(spark, str(tmp_path), "csv", schema, dialect=dialect), expected
    )
    assert read_files(
        spark, str(tmp_path), "csv", schema, dialect=dialect
    ).count() == len(expected)
    assert_rows(
        parse_files(
            spark.createDataFrame([(text,)], "text string"), "text", schema, dialect
        ),
        expected,
    )


def test_long_crlf_records_are_parsed_across_buffer_boundaries(spark, tmp_path):
    rows = [(i, "a\r\nb " * (i * 37 % 900 + 1), i) for i in range(2_000)]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([LEDGER_SCHEMA.names, *rows])
    assert_rows(
        read_files(
            spark,
            str(tmp_path),
            "csv",
            LEDGER_SCHEMA,
            dialect=CsvDialect(multi_line=True),
        ),
        rows,
    )


def test_multi_line_dialect_uses_small_buffer_unless_overridden():
    assert int(CsvDialect(multi_line=True).file_options()["inputBufferSize"]) <= 65_536
    assert (
        CsvDialect(multi_line=True, options={"inputBufferSize": "99"}).file_options()[
            "inputBufferSize"
        ]
        == "99"
    )


def test_buffer_boundary_position_does_not_affect_edge_case_records(spark, tmp_path):
    schema = StructType.fromDDL("a string, b string")
    dialect = CsvDialect(multi_line=True)
    buffer_size = int(dialect.file_options()["inputBufferSize"])
    # Synthetic duplicate, empty, short, long and incorrectly quoted records.
    edge_cases = '1,"a\r\n""b"""\r\n1,"a\r\n""b"""\r\n,\r\n  \n\r\n"",x \r\n2\n3,4,5,6\n"a"b,c"d\n"e" ,\U0001f642\r\n7,"open'
    paddings = [
        *range(buffer_size - len(edge_cases) - 10, buffer_size),
        3 * buffer_size,
    ]
    for padding in paddings:
        (tmp_path / f"{padding}.csv").write_bytes(
            f"a,b\n0,{'x' * padding}\r\n{edge_cases}".encode()
        )
    small_buffer_df, large_buffer_df = (
        read_files(
            spark, str(tmp_path), "csv", schema, dialect=dialect, options=options
        )
        for options in ({}, {"inputBufferSize": str(4 * buffer_size)})
    )
    assert_rows(small_buffer_df, large_buffer_df)
    assert_rows(
        small_buffer_df.filter("a = '0'").selectExpr("length(b)"), zip(paddings)
    )


def test_separator_and_quote_are_configurable(spark):
    files_df = spark.createDataFrame(
        [("id|name|amount\n1|'a|''b''\nc'|2\n3|5' pipe|4\n5|x|6",)], "text string"
    )
    parsed_df = parse_files(
        files_df,
        "text",
        LEDGER_SCHEMA,
        CsvDialect(separator="|", quote="'", multi_line=True),
    )
    assert_rows(parsed_df, [(1, "a|'b'\nc", 2), (3, "5' pipe", 4), (5, "x", 6)])


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'x,y,z\r\n1,"",oops\r\n\r\n2\r\n3, b ,4,surplus\r\n,,\r\n'
    )
    df = read_files(spark, str(tmp_path), "csv", LEDGER_SCHEMA)
    assert df.schema == LEDGER_SCHEMA
    assert_rows(
        df, [(1, None, None), (2, None, None), (3, " b ", 4), (None, None, None)]
    )


def test_reader_options_are_forwarded(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("id,name,amount\n1,café,2\n".encode("latin-1"))
    df = read_files(
        spark, str(tmp_path), "csv", LEDGER_SCHEMA, options={"encoding": "ISO-8859-1"}
    )
    assert_rows(df, [(1, "café", 2)])


def test_schema_inference_scans_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("small,large,real,word,none\n1,1,1,1,\n")
    (tmp_path / "b.csv").write_text(
        "small,large,real,word,none\n-2,3000000000,.5,11.5%,\n"
    )
    df = read_files(spark, str(tmp_path), "csv", infer_types=True)
    assert df.schema == StructType.fromDDL(
        "small int, large bigint, real double, word string, none string"
    )
    assert_rows(df, [(1, 1, 1.0, "1", None), (-2, 3_000_000_000, 0.5, "11.5%", None)])


def test_require_header_needs_one_matching_header_and_ignores_data_rows(
    spark, tmp_path
):
    (tmp_path / "large.csv").write_text("id;name;amount\n" + "1;a,b,c,d;2\n" * 900)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        with pytest.raises(LayoutError):
            require_header(spark, str(tmp_path), LEDGER_SCHEMA)
        (tmp_path / "small.csv").write_text("x,y,z")
        require_header(spark, str(tmp_path), LEDGER_SCHEMA)


def test_readers_reject_invalid_arguments(spark, tmp_path):
    with pytest.raises(ValueError, match="needs a schema"):
        read_files(spark, str(tmp_path), "csv")
    with pytest.raises(ValueError, match="pass the schema"):
        read_written_files(spark, str(tmp_path), "json")
    with pytest.raises(ValueError, match="must not be empty"):
        read_files(spark, " ", "csv", LEDGER_SCHEMA)
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path / "absent"), "csv", LEDGER_SCHEMA)
    for reader in (read_files, read_written_files):
        with pytest.raises(ValueError, match="Unsupported file format"):
            reader(spark, str(tmp_path), "xlsx", LEDGER_SCHEMA)
