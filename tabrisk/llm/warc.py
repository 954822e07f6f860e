"""Convert ARC files to WARC 1.1 and read WARC files."""

import logging
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabrisk.events import log_event
from tabrisk.llm.arc import parse_arc
from tabrisk.llm.archives import (
    MAX_LINE_BYTES,
    ARCHIVE_CODECS,
    parse_archives,
    read_block,
    warc_sha1_digest,
    split_http,
    write_archives,
)
from tabrisk.operators.lookup import join_lookup
from tabrisk.workspace import checkpoint_dataframe, scratch_folder

MIN_REVISIT_BYTES = 1_000
FILE_BYTES = 16 * 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_HEADER_COLUMNS = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-date": "date",
    "warc-ip-address": "ip",
    "content-type": "content_type",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
    "warc-truncated": "truncated",
}
WARC_RECORD_SCHEMA = (
    "archive string, offset long, problem string, "
    + "".join(f"{column} string, " for column in _HEADER_COLUMNS.values())
    + "http_head binary, payload_bytes long, payload binary"
)
# WARC digests use the standard Base32 alphabet, while Spark's conv() uses the base32hex alphabet.
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


class ConversionStats(NamedTuple):
    """Counts of records written, revisit records among them, and corrupt sections encountered."""

    records: int
    revisits: int
    problems: int


def _to_warc_date(arc_date: Column) -> Column:
    """Convert an ARC date (UTC, time optional) to ISO 8601. Invalid dates fall back to the Unix epoch."""
    digits = F.rpad(arc_date, 14, "0")
    iso_date = F.regexp_replace(
        digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return F.when(iso_date.try_cast("timestamp").isNotNull(), iso_date).otherwise(
        "1970-01-01T00:00:00Z"
    )


def _escape_uri(url: Column) -> Column:
    return F.replace(
        F.replace(url, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )


def _serialize_record(is_revisit: Column) -> Column:
    """Serialize a record to WARC bytes. Revisit records keep the HTTP headers but omit the payload."""
    is_warcinfo = F.col("record_type") == "warcinfo"
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    media_type = F.regexp_substr("content_type", F.lit(r"^[!-~]+/[ -~]+"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": _to_warc_date(F.col("date")),
        "WARC-Target-URI": F.when(~is_warcinfo, _escape_uri(F.col("url"))),
        "WARC-IP-Address": F.when(
            ~is_warcinfo & ~F.col("ip").isin("-", "0", "0.0.0.0"), F.col("ip")
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _escape_uri(F.col("original.url"))
        ),
        "WARC-Refers-To-Date": F.when(
            is_revisit, _to_warc_date(F.col("original.date"))
        ),
        "WARC-Payload-Digest": F.when(~is_warcinfo, F.col("payload_digest")),
        "WARC-Block-Digest": F.when(~is_revisit, F.col("block_digest")),
        "WARC-Truncated": F.when(is_revisit, "length").when(
            F.col("truncated"), "unspecified"
        ),
        "Content-Type": F.when(
            F.col("record_type") == "response", "application/http;msgtype=response"
        ).otherwise(F.coalesce(media_type, F.lit("application/octet-stream"))),
        "Content-Length": F.length("http_head")
        + F.when(is_revisit, 0).otherwise(F.col("payload_bytes")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines, F.lit(_LINE_END))
    return F.concat(header.cast("binary"), block, F.lit(2 * _LINE_END.encode()))


def _join_original_records(
    records: DataFrame, revisit_from_bytes: int, precedence: Column
) -> DataFrame:
    """Join the ``original`` record onto records with duplicate payloads. Groups by digest, not by payload."""
    meets_min_size = F.col("payload_bytes") >= revisit_from_bytes
    is_eligible = (
        (F.col("record_type") == "response") & ~F.col("truncated") & meets_min_size
    )
    keyed_df = records.withColumn(
        "repeated", F.when(is_eligible, F.col("payload_digest"))
    )
    first_record = F.min_by(
        F.struct("record_id", "url", "date"),
        F.struct(precedence.isNull(), precedence, "record_id"),
    )
    originals = (
        keyed_df.filter(is_eligible)
        .groupBy("repeated")
        .agg(first_record.alias("original"), F.count("*").alias("copies"))
    )
    return join_lookup(
        keyed_df,
        checkpoint_dataframe(originals.filter(F.col("copies") > 1).drop("copies")),
        "repeated",
    )


def convert_arc(
    archives: DataFrame,
    path: str,
    revisit_from_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
    compression: str = "none",
    file_bytes: int = FILE_BYTES,
) -> ConversionStats:
    """Write every record of the ARC files in ``archives`` (path, content) to WARC files in a new folder.

    The ARC file header becomes ``warcinfo``, an HTTP capture ``response`` and anything else ``resource``.
    Untruncated responses with identical payloads of at least ``revisit_from_bytes`` are deduplicated: the
    first is kept and the rest become ``revisit`` records that refer to it. They are ordered by ``precedence``,
    an expression over the ``ARC_RECORD_SCHEMA`` columns that defaults to the date, with nulls last and ties
    broken by record ID.

    Payloads are preserved byte for byte, regardless of size or content. Corrupt sections are skipped, counted
    and logged; see ``parse_arc``. A file passed twice is written twice, and empty input produces no records.

    Readers load whole files into memory, so each file holds at most ``file_bytes`` of records, or a single
    larger record. With ``gzip`` compression, each record is compressed separately, as replay tools expect.
    """
    if compression not in ARCHIVE_CODECS:
        raise ValueError(f"The compression must be {' or '.join(ARCHIVE_CODECS)}")
    spark = archives.sparkSession
    observation = Observation()
    with scratch_folder(spark, "records") as staging_path:
        parse_arc(archives).write.parquet(staging_path, compression="zstd")
        parsed_df = spark.read.parquet(staging_path)
        error_count = parsed_df.filter(F.col("problem").isNotNull()).count()
        sort_key = F.col("date") if precedence is None else precedence
        records = _join_original_records(
            parsed_df.filter(F.col("problem").isNull()), revisit_from_bytes, sort_key
        )
        is_revisit = F.coalesce(
            F.col("original.record_id") != F.col("record_id"), F.lit(False)
        )
        records = records.observe(
            observation,
            F.count("*").alias("records"),
            F.count_if(is_revisit).alias("revisits"),
        )
        write_archives(
            records.select(_serialize_record(is_revisit).alias("record")),
            path,
            ARCHIVE_CODECS[compression],
            file_bytes,
        )
    stats = ConversionStats(**observation.get, problems=error_count)
    log_event(
        "arc_converted",
        logging.WARNING if error_count else logging.INFO,
        **stats._asdict(),
    )
    return stats


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _read_records(
    _archive: str, stream: BinaryIO, with_payloads: bool
) -> Iterator[dict]:
    skipping = False
    while line := stream.readline(MAX_LINE_BYTES):
        offset = stream.tell() - len(line)
        fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            if line.strip() and not skipping:
                skipping = True
                yield {"offset": offset, "problem": "no WARC header with a length"}
            continue
        block = read_block(stream, int(fields["content-length"]))
        skipping = False
        expected_digest = fields.get("warc-block-digest", "")
        error = None
        if len(block) < int(fields["content-length"]):
            error = "the file ends within the block"
        elif expected_digest.startswith(
            "sha1:"
        ) and expected_digest != warc_sha1_digest(block):
            error = "the block does not have its declared digest"
        http_head, payload = split_http(block)
        yield {column: fields.get(name) for name, column in _HEADER_COLUMNS.items()} | {
            "offset": offset,
            "problem": error,
            "http_head": http_head,
            "payload_bytes": len(payload),
            "payload": payload if with_payloads else None,
        }


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, one row per record. Files are not split across tasks.

    ``problem`` is null unless a header is malformed, or a block is truncated or fails its SHA-1 check.
    If ``with_payloads`` is false, blocks are still read and validated, but ``payload`` is null.
    """
    files = spark.read.format("binaryFile").load(path)
    return parse_archives(
        files,
        "path",
        "content",
        partial(_read_records, with_payloads=with_payloads),
        WARC_RECORD_SCHEMA,
    )


def digest_to_hex(digest: Column) -> Column:
    """Convert a header's Base32 ``sha1:`` digest to 40 lowercase hex digits."""
    digits = F.translate(F.substring(digest, 6, 32), _BASE32, _BASE32_HEX)
    hex_chunks = [
        F.lpad(F.conv(F.substring(digits, start, 8), 32, 16), 10, "0")
        for start in range(1, 33, 8)
    ]
    return F.lower(F.concat(*hex_chunks))
