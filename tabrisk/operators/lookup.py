"""Skew-aware joins to a lookup table with one row per join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from tabrisk.functions.columns import column
from tabrisk.session import shuffle_partitions
from tabrisk.workspace import checkpoint_dataframe

BROADCAST_BYTES = 32 * 2**20
_WORD_BYTES = 8
_SALT_BUCKETS_PER_PARTITION = 16


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of each value of ``field``, in bytes."""
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType):
        return F.lit(_WORD_BYTES)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * _WORD_BYTES
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    else:
        payload_bytes = F.octet_length(value.cast("string"))
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _WORD_BYTES


def _measured_bytes(df: DataFrame) -> int:
    column_sizes = df.agg(
        *[F.sum(_estimate_field_bytes(field)) for field in df.schema]
    ).first()
    return sum(size or 0 for size in column_sizes)


def _to_hashable(field: StructField) -> Column:
    """Cast a field to string unless it is numeric, string or binary, as Spark cannot hash maps or variants."""
    value = column(field.name)
    return (
        value
        if isinstance(field.dataType, (NumericType, StringType, BinaryType))
        else value.cast("string")
    )


def _salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a shuffle join that salts hot keys into buckets, each a fraction of the average partition size.

    Fewer than ``num_partitions * _SALT_BUCKETS_PER_PARTITION`` keys can exceed one bucket, which bounds the
    broadcast hot key list. Null keys are salted too, as those unmatched rows would also land in one task.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    rows_per_bucket = df.count() // (num_partitions * _SALT_BUCKETS_PER_PARTITION) + 1
    key_counts = df.groupBy(column(key).alias("_hot_key")).count()
    bucket_counts = key_counts.select(
        "_hot_key", F.ceil(F.col("count") / rows_per_bucket).alias("_pieces")
    )
    hot_keys = F.broadcast(
        checkpoint_dataframe(bucket_counts.filter(F.col("_pieces") > 1))
    )

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        joined_df = input_df.join(
            hot_keys, column(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined_df.drop("_hot_key").fillna({"_pieces": 1})

    # Every salt matches the same lookup row, but a retried task must send each row to the same partition.
    # Derive the salt from the row's contents rather than its position to keep it deterministic.
    hash_bucket = F.pmod(F.xxhash64(*map(_to_hashable, df.schema)), "_pieces")
    salt = F.when(F.col("_pieces") > 1, hash_bucket).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    salted_df = with_bucket_count(df).withColumn("_piece", salt).drop("_pieces")
    replicated_lookup_df = (
        with_bucket_count(lookup_df).withColumn("_piece", all_salts).drop("_pieces")
    )
    return salted_df.join(replicated_lookup_df, [key, "_piece"], "left").drop("_piece")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which should be stored or checkpointed because it is read twice.

    If the lookup's estimated size is at most ``broadcast_bytes``, it is broadcast to avoid shuffling ``df``.
    Otherwise a salted shuffle join spreads hot keys across tasks. Streaming inputs are not salted because
    their keys cannot be counted in advance; the micro-batch size bounds the skew instead.
    """
    if _measured_bytes(lookup_df) <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), key, "left")
    return (
        df.join(lookup_df, key, "left")
        if df.isStreaming
        else _salted_join(df, lookup_df, key)
    )
