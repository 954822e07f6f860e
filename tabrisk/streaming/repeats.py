"""Streaming deduplication that handles arbitrarily late duplicates."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from tabrisk.functions.columns import column

# xxhash64 is collision-free for a single value of up to 64 bits, and normalizes -0.0 and NaNs. Use it in
# place of the raw bits, because formatting doubles and timestamps costs more than computing the digest.
_FIXED_WIDTH_TYPES = (IntegralType, DoubleType, DateType, TimestampType)


def _encode_field(field: StructField) -> Column:
    """Encode a field as a string that stays unambiguous when concatenated. Null becomes the empty string."""
    value = column(field.name)
    if isinstance(field.dataType, _FIXED_WIDTH_TYPES):
        token = F.hex(F.xxhash64(value))
    else:
        text = value.cast("string")
        token = F.concat(F.hex(F.octet_length(text)), F.lit(":"), text)
    return F.when(value.isNull(), "").otherwise(token)


def row_digest(schema: StructType) -> Column:
    """Return the SHA-256 of a row's values, giving a 32-byte state key regardless of row size."""
    return F.unhex(F.sha2(F.concat_ws(",", *map(_encode_field, schema)), 256))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each ``key``. There is no watermark, so state is never evicted.

    Spark's streaming ``dropDuplicates`` shuffles every row, which sends all duplicates of a hot key
    to the same task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
