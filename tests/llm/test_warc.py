"""Test converting ARC to WARC and reading it back. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tabrisk.llm.arc import parse_arc
from tabrisk.llm.warc import convert_arc, digest_to_hex, read_warc
from tests.llm.corpora import table
from tests.support import assert_rows, list_data_files

FILE_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains every byte value, plus sequences that look like record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 192.0.2.1 19990101000000 text/html 3\nabc\n"
)


def make_arc_record(
    version, url, block, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        " 200 fac069150613fe55 http://a.example/moved here 209 old.arc"
        if version == 2
        else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version):
    return make_arc_record(
        version,
        "filedesc://old.arc",
        b"%d 0 Example\nURL IP-address\n" % version,
        content_type="text/plain",
    )


def run_conversion(spark, tmp_path, files, **options):
    report = convert_arc(
        table(spark, files, FILE_SCHEMA), str(tmp_path / "warc"), **options
    )
    return report, read_warc(spark, str(tmp_path / "warc"))


@pytest.mark.parametrize(
    "version, pack, compression", [(1, bytes, "gzip"), (2, gzip.compress, "none")]
)
def test_conversion_preserves_records(spark, tmp_path, version, pack, compression):
    large_payload = EDGE_CASE_PAYLOAD * 30_000
    records = [
        description(version),
        make_arc_record(
            version,
            "http://a.example/with space",
            HTTP_HEADER + EDGE_CASE_PAYLOAD,
            content_type="text/html; charset=x",
        ),
        make_arc_record(
            version, "http://a.example/empty", HTTP_HEADER, date="19961104"
        ),
        make_arc_record(
            version,
            "http://a.example/long",
            HTTP_HEADER + large_payload,
            date="19961399000000",
        ),
        make_arc_record(
            version, "ftp://a.example/raw", EDGE_CASE_PAYLOAD, content_type="no-type"
        ),
        make_arc_record(version, "dns:a.example", b"", content_type="text/dns"),
    ]
    report, warc_df = run_conversion(
        spark,
        tmp_path,
        [("old.arc", b"".join(map(pack, records)))],
        compression=compression,
    )
    assert (
        report == (6, 0, 0)
        and warc_df.filter("problem IS NULL").select("record_id").distinct().count()
        == 6
    )
    response = ("response", "application/http;msgtype=response", HTTP_HEADER)
    expected = [
        (
            "http://a.example/with%20space",
            "1996-11-04T14:21:03Z",
            *response,
            EDGE_CASE_PAYLOAD,
        ),
        ("http://a.example/empty", "1996-11-04T00:00:00Z", *response, b""),
        ("http://a.example/long", "1970-01-01T00:00:00Z", *response, large_payload),
        (
            "ftp://a.example/raw",
            "1996-11-04T14:21:03Z",
            "resource",
            "application/octet-stream",
            b"",
            EDGE_CASE_PAYLOAD,
        ),
        ("dns:a.example", "1996-11-04T14:21:03Z", "resource", "text/dns", b"", b""),
    ]
    columns = ["url", "date", "record_type", "content_type", "http_head", "payload"]
    captures_df = warc_df.filter("record_type <> 'warcinfo'").select(
        *columns, digest_to_hex(F.col("payload_digest"))
    )
    assert_rows(
        captures_df, [(*row, hashlib.sha1(row[-1]).hexdigest()) for row in expected]
    )


def test_output_is_deterministic_and_follows_warc_spec(spark, tmp_path):
    (tmp_path / "old.arc").write_bytes(
        make_arc_record(1, "http://a.example/", HTTP_HEADER + b"hi")
    )
    for name in ("first", "second"):
        convert_arc(
            spark.read.format("binaryFile").load(str(tmp_path / "old.arc")),
            str(tmp_path / name),
        )
    first, second = (file.read_bytes() for file in list_data_files(tmp_path))
    payload_digest, block_digest = (
        base64.b32encode(hashlib.sha1(part).digest())
        for part in (b"hi", HTTP_HEADER + b"hi")
    )
    assert first == second
    assert re.sub(rb"[0-9a-f-]{36}", b"ID", first) == (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:ID>\r\nWARC-Date: 1996-11-04T14:21:03Z\r\n"
        b"WARC-Target-URI: http://a.example/\r\nWARC-IP-Address: 192.0.2.1\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nWARC-Block-Digest: sha1:%s\r\n"
        b"Content-Type: application/http;msgtype=response\r\nContent-Length: 46\r\n\r\n%shi\r\n\r\n"
    ) % (payload_digest, block_digest, HTTP_HEADER)


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


@pytest.mark.parametrize(
    "sizes", [[0, 10, 500], [2**24]], ids=["small", "size beyond three bytes"]
)
def test_each_record_is_a_gzip_member(spark, tmp_path, sizes):
    content = b"".join(
        make_arc_record(1, "http://a.example/", HTTP_HEADER + b"x" * size)
        for size in sizes
    )
    run_conversion(spark, tmp_path, [("old.arc", content)], compression="gzip")
    members = [
        member
        for file in list_data_files(tmp_path)
        for member in iter_gzip_members(file.read_bytes())
        if member
    ]
    assert len(members) == len(sizes)
    for member, size in zip(members, sizes):
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            HTTP_HEADER + b"x" * size + b"\r\n\r\n"
        )


@pytest.mark.parametrize(
    "compression, suffix", [("none", ".warc"), ("gzip", ".warc.gz")]
)
def test_only_single_record_files_exceed_size_limit(
    spark, tmp_path, compression, suffix
):
    payloads = [
        random.Random(seed).randbytes(20_000 if seed == 7 else 900)
        for seed in range(30)
    ]
    content = b"".join(
        make_arc_record(1, "http://a.example/", HTTP_HEADER + payload)
        for payload in payloads
    )
    _, warc_df = run_conversion(
        spark,
        tmp_path,
        [("old.arc", content)],
        compression=compression,
        file_bytes=5_000,
    )
    assert_rows(
        warc_df.select("payload", "problem"), [(payload, None) for payload in payloads]
    )
    *other_sizes, largest_size = sorted(
        file.stat().st_size for file in list_data_files(tmp_path)
    )
    assert 2_500 < max(other_sizes) <= 5_000 and largest_size < 20_900
    assert all(file.name.endswith(suffix) for file in list_data_files(tmp_path))


def test_unsupported_compression_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="none or gzip"):
        run_conversion(spark, tmp_path, [], compression="lz4")


def test_large_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    def make_arc_file(name, year, payload):
        return (
            name,
            make_arc_record(
                1,
                f"http://{name}.example/",
                HTTP_HEADER + payload,
                date=f"{year}0101000000",
            ),
        )

    files = [
        make_arc_file(name, year, b"x" * 10)
        for name, year in {"b": 2001, "a": 2000, "c": 2002}.items()
    ]
    files += [make_arc_file(name, 2000, b"y" * 9) for name in "de"] + [
        make_arc_file(name, 2000, b"z" * 10) for name in "fg"
    ]
    report, warc_df = run_conversion(spark, tmp_path, files, revisit_from_bytes=10)
    by_name = {row.url[7]: row for row in warc_df.collect()}
    assert report == (7, 3, 0)
    assert [by_name[name].refers_to for name in "abcde"] == [
        None,
        *[by_name["a"].record_id] * 2,
        None,
        None,
    ]
    assert (by_name["b"].record_type, by_name["b"].http_head, by_name["b"].payload) == (
        "revisit",
        HTTP_HEADER,
        b"",
    )
    assert by_name["b"].payload_digest == by_name["a"].payload_digest
    assert {by_name[name].record_type for name in "fg"} == {"response", "revisit"}


def test_parse_arc_reports_corrupt_records_and_continues(spark):
    record = make_arc_record(1, "http://a.example/", HTTP_HEADER + b"12345")
    files = {
        "null": None,
        "empty": b"",
        "garbage": record + b"not a header\nnor this\n" + record,
        "endless line": description(2) + b"a 1 20000101000000 " * 20_000 + b"x\n",
        "cut": record[:-3],
        "absurd length": record.replace(b" 49\n", b" 99999999999999999999\n"),
        "gzip": gzip.compress(record) + gzip.compress(record)[:30],
        "two versions": description(2) + record + description(1) + record,
        None: record,
    }
    parsed_df = parse_arc(table(spark, list(files.items()), FILE_SCHEMA)).filter(
        "record_type IS DISTINCT FROM 'warcinfo'"
    )
    valid = (b"12345", False, False)
    corrupt = (None, None, True)
    expected = [
        *[
            ("garbage", *valid),
            ("garbage", *corrupt),
            ("garbage", *valid),
            ("endless line", *corrupt),
        ],
        *[("cut", b"123", True, False), ("absurd length", b"12345\n", True, False)],
        *[
            ("gzip", *valid),
            ("gzip", *corrupt),
            ("two versions", *corrupt),
            ("two versions", *valid),
            (None, *valid),
        ],
    ]
    assert_rows(
        parsed_df.select(
            "archive", "payload", "truncated", F.col("problem").isNotNull()
        ),
        expected,
    )


def test_read_warc_detects_corrupt_and_truncated_blocks(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha1:%s\r\ncontent-length: 3\r\n\r\n"
        % digest
    )
    (tmp_path / "a.warc").write_bytes(
        header + b"abc\r\n\r\n" + header + b"abd\r\n\r\nnoise\r\n" + header + b"a"
    )
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(row.problem or "").split()[-1:] for row in records] == [
        [],
        ["digest"],
        ["length"],
        ["block"],
    ]
    assert records[0].record_type == "resource"


def test_empty_input_produces_no_records(spark, tmp_path):
    report, warc_df = run_conversion(spark, tmp_path, [])
    assert report == (0, 0, 0) and warc_df.isEmpty()
