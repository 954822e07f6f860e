"""Parser for legacy ARC web archives, versions 1 and 2.

Each record is a header line followed by a content block, whose length in bytes is the header's last field.
The first record, ``filedesc``, declares the version, which determines the fields of every header:

    1: URL IP-address Archive-date Content-type Archive-length
    2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from tabrisk.llm.archives import (
    MAX_LINE_BYTES,
    parse_archives,
    read_block,
    warc_sha1_digest,
    split_http,
)

ARC_RECORD_SCHEMA = (
    "archive string, offset long, problem string, version int, record_id string, record_type string, "
    "url string, ip string, date string, content_type string, http_head binary, payload binary, "
    "payload_bytes long, payload_digest string, block_digest string, truncated boolean"
)
_FILEDESC_PREFIX = "filedesc:"
_DATE, _CODE, _OFFSET, _LENGTH = map(
    re.compile, ("[0-9]{8,14}", "[0-9]{1,3}|-", "[0-9]+|-", "[0-9]{1,20}\r?\n")
)


class _Header(NamedTuple):
    url: str
    ip: str
    date: str
    content_type: str
    length: int


def _find_match_index(
    pattern: re.Pattern, tokens: Sequence[str], start: int
) -> int | None:
    return next(
        (
            index
            for index in range(start, len(tokens))
            if pattern.fullmatch(tokens[index])
        ),
        None,
    )


def _parse_header(line: str, version: int) -> _Header | None:
    """Parse a header, locating fields by regex because old crawlers left spaces in URLs, content types and locations."""
    *tokens, length = line.split(" ")
    date_index = _find_match_index(_DATE, tokens[:-1], 2)
    if date_index is None or not tokens[0] or not _LENGTH.fullmatch(length):
        return None
    type_end = len(tokens)
    if version == 2:
        type_end = _find_match_index(_CODE, tokens[:-4], date_index + 2)
        if type_end is None or not _OFFSET.fullmatch(tokens[-2]):
            return None
    url = " ".join(tokens[: date_index - 1])
    content_type = " ".join(tokens[date_index + 1 : type_end])
    return _Header(
        url, tokens[date_index - 1], tokens[date_index], content_type, int(length)
    )


def _build_record(archive: str, offset: int, header: _Header, block: bytes) -> dict:
    """Build a record with a WARC-compatible ID, record type and digests."""
    (http_head, payload), block_digest = split_http(block), warc_sha1_digest(block)
    return header._asdict() | {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}#{block_digest}').urn}>",
        "record_type": (
            "warcinfo"
            if header.url.startswith(_FILEDESC_PREFIX)
            else "response" if http_head else "resource"
        ),
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": warc_sha1_digest(payload) if http_head else block_digest,
        "block_digest": block_digest,
        "truncated": len(block) < header.length,
    }


def _read_records(archive: str, stream: BinaryIO) -> Iterator[dict]:
    version, skipping = 1, False
    while raw_line := stream.readline(MAX_LINE_BYTES):
        offset = stream.tell() - len(raw_line)
        line = raw_line.decode(errors="replace")
        # The version is declared after the filedesc header, so parse it as v1; length is last in both versions.
        header = _parse_header(
            line, 1 if line.startswith(_FILEDESC_PREFIX) else version
        )
        if header is None:
            if line.strip() and not skipping:
                skipping = True
                yield {
                    "offset": offset,
                    "problem": f"no header line of ARC version {version}",
                }
            continue
        block = read_block(stream, header.length)
        skipping = False
        if line.startswith(_FILEDESC_PREFIX):
            version = 2 if block.startswith(b"2 ") else 1
            header = _parse_header(line, version) or header
        yield {"offset": offset, "version": version} | _build_record(
            archive, offset, header, block
        )


def parse_arc(
    archives_df: DataFrame, name_column: str = "path", content_column: str = "content"
) -> DataFrame:
    """Parse whole ARC files, optionally gzipped, into rows matching ``ARC_RECORD_SCHEMA``.

    Accepts input from Spark's ``binaryFile`` source. Null or empty files produce no records. A record cut off
    by EOF is kept and flagged as ``truncated``. Corrupt data produces a row with only ``archive``, ``offset``
    and ``problem`` set, and parsing resumes at the next valid header. Record IDs are deterministic, derived
    from the file name and the record's offset and content.
    """
    return parse_archives(
        archives_df, name_column, content_column, _read_records, ARC_RECORD_SCHEMA
    )
