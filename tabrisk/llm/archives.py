"""Utilities for reading and writing web archive files."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabrisk.concurrency import map_concurrently
from tabrisk.folders import Folder
from tabrisk.functions.columns import column

MAX_LINE_BYTES = 2**24
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 2_000
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")

RecordReader = Callable[[str, BinaryIO], Iterator[dict]]


class ArchiveCodec(NamedTuple):
    """An archive format: its file suffix, per-record encoder and the expected last byte of each file."""

    suffix: str
    pack: Callable[[bytes], bytes]
    last_byte: bytes


# Compress each record as a separate gzip member so that readers can seek to any record's offset.
ARCHIVE_CODECS = {
    "none": ArchiveCodec(".warc", bytes, b"\n"),
    "gzip": ArchiveCodec(
        ".warc.gz", partial(gzip.compress, compresslevel=6, mtime=0), b"\0"
    ),
}


def warc_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the closing blank line) and payload. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_file(name: str, content: bytes, reader: RecordReader) -> Iterator[dict]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        yield from reader(name, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": f"broken gzip data: {error}"}


def parse_archives(
    archives: DataFrame,
    name_column: str,
    content_column: str,
    reader: RecordReader,
    schema: str,
) -> DataFrame:
    """Parse each archive into rows with ``reader``. Files are decompressed as a stream and emitted in batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for record in _read_file(name.as_py(), content.as_py() or b"", reader):
                rows.append(record | {"archive": name.as_py()})
                buffered_bytes += record.get("payload_bytes", 0)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = archives.select(
        column(name_column).cast("string"), column(content_column).cast("binary")
    )
    return files.mapInArrow(parse_batches, schema)


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], codec: ArchiveCodec, max_file_bytes: int
) -> Iterator[bytearray]:
    content = bytearray()
    for record in (
        codec.pack(value.as_py()) for batch in batches for value in batch[0]
    ):
        if content and len(content) + len(record) > max_file_bytes:
            yield content
            content = bytearray()
        content += record
    if content:
        yield content


def write_archives(
    records: DataFrame, path: str, codec: ArchiveCodec, max_file_bytes: int
) -> None:
    """Write a single binary column of serialized records to the new folder ``path``, without a shuffle.

    Each file holds up to ``max_file_bytes`` of records, or one oversized record. Writes use Spark's commit
    protocol, so task retries do not duplicate records. Files are renamed to the codec's suffix after the commit.
    """

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in _iter_file_contents(batches, codec, max_file_bytes):
            # A gzip member ends with the high byte of its uncompressed size. If nonzero, append an empty member.
            if not content.endswith(codec.last_byte):
                content += codec.pack(b"")
            yield pa.record_batch(
                {"content": pa.array([memoryview(content)[:-1]], pa.binary())}
            )

    # The text writer does not validate string bytes, and restores each file's last byte as the line separator.
    contents = records.mapInArrow(build_files, "content binary").select(
        column("content").cast("string")
    )
    contents.write.option("maxRecordsPerFile", 1).text(
        path, "none", lineSep=codec.last_byte.decode()
    )
    folder = Folder(records.sparkSession, path)

    def rename_file(name: str) -> None:
        folder.move(name, folder, name.removesuffix(".txt") + codec.suffix)

    map_concurrently(records.sparkSession, rename_file, folder.names())
