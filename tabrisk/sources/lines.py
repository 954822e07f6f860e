"""Line-based text file reading that flags the first line of each file.

Spark's CSV reader treats a lone carriage return as a line terminator and skips tab-only lines. The text
reader does neither, and can still split a large file across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.schemas import TEXT

LINE_SCHEMA = StructType().add("value", TEXT)
LINE_OPTIONS = {"lineSep": "\n"}


def _is_first_block() -> Column:
    return F.col("_metadata.file_block_start") == 0


def _strip_line(raw_line: Column, encoding: str | None) -> Column:
    line = (
        F.decode(raw_line.cast("binary"), encoding)
        if encoding
        else raw_line.cast("string")
    )
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def read_first_line(scan_df: DataFrame, encoding: str | None = None) -> str | None:
    """Return the first line of an arbitrary file using a single task, or None if all files are empty."""
    row = (
        scan_df.filter(_is_first_block())
        .select(_strip_line(F.col("value"), encoding))
        .head()
    )
    return None if row is None else row[0]


def mark_first_lines(scan_df: DataFrame, encoding: str | None = None) -> DataFrame:
    """Return ``line`` (LF or CRLF stripped) and ``is_first`` for a batch or streaming scan using ``LINE_OPTIONS``.

    ``encoding`` defaults to UTF-8 and must use ASCII-compatible line terminators.
    """

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task reads its file splits sequentially, so a change to a non-zero file ID marks a file's first line.
        last_id = [0]
        for batch in batches:
            file_ids = np.concatenate([last_id, batch["opened_file"].to_numpy()])
            yield pa.record_batch(
                {
                    "line": batch["line"],
                    "is_first": (file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0),
                }
            )
            last_id = file_ids[-1:]

    file_id = F.when(_is_first_block(), F.xxhash64("_metadata.file_path")).otherwise(0)
    raw_df = scan_df.select(
        F.col("value").cast("binary").alias("line"), file_id.alias("opened_file")
    )
    marked_df = raw_df.mapInArrow(mark_batches, "line binary, is_first boolean")
    return marked_df.withColumn("line", _strip_line(F.col("line"), encoding))
