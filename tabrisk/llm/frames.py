"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.llm.arrays import slice_texts
from tabrisk.operators.lookup import join_lookup
from tabrisk.session import temporary_settings
from tabrisk.workspace import new_folder_path


def sanitize_text(column_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(column_name)), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    # Keep the digest non-nullable, or a join on it would hash every text again for the null check.
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int,
    max_rows: int | None = None,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-limited batches of texts. Texts must not be null."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts, max_bytes, max_rows):
                yield kernel(texts[row_slice])

    return F.arrow_udf(apply_kernel, return_type)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so that consumers can prune columns.

    Shuffle files are cleaned up when the write finishes instead of at the next garbage collection.
    """
    path = new_folder_path(df.sparkSession, name)
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_large_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run ``join_lookup`` with a lookup table that grows with the corpus. Both sides should be materialized.

    Hot keys are salted. The lookup is broadcast only if its measured size is below the session's threshold.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return join_lookup(df, lookup, key, sql_conf.autoBroadcastJoinThreshold())
