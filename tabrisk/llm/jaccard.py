"""Exact Jaccard similarity self-join on word shingles, for near-duplicate detection and removal.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. Each text is represented by its
set of ``width``-word shingles; a shorter text forms a single shingle. Null and blank texts have an empty set
and match nothing, not even their duplicates. Texts are not truncated, and the threshold is inclusive.
Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.functions.columns import column
from tabrisk.llm.frames import (
    join_large_lookup,
    materialize,
    text_digest,
    sanitize_text,
)
from tabrisk.llm.prefix_join import PrefixJoin
from tabrisk.llm.shingles import (
    FREQUENCY_RESPONSE_SCHEMA,
    PROFILE_SCHEMA,
    FREQUENCY_REQUEST_SCHEMA,
    ChunkProfiler,
    aggregate_frequencies,
)
from tabrisk.operators.lookup import join_lookup
from tabrisk.session import shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
CHUNK_BYTES = 6 * 2**20
_CHUNKS_PER_BUCKET = 2


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch, keeping the smallest id, so that duplicates cannot skew a chunk."""
    for batch in batches:
        deduplicated = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([("id", "min")])
        )
        yield from deduplicated.select(["id_min", "text"]).rename_columns(
            ["id", "text"]
        ).to_batches()


def _repartition_round_robin(df: DataFrame, group_column: str) -> DataFrame:
    """Assign numbered, equal-sized groups to partitions round-robin, avoiding the skew of hash partitioning."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), group_column)


class JaccardJoin:
    """A similarity self-join of ``documents`` at ``threshold``. Text profiles are materialized on construction.

    Each row is a document, even if its id is null or duplicated. Ids are numbers or strings, and other
    columns are ignored. Each task holds about ``chunk_bytes`` of text at a time.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        id_column: str = "doc_id",
        text_column: str = "text",
        chunk_bytes: int = CHUNK_BYTES,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        self._documents = documents
        self._id_column = id_column
        self._text = sanitize_text(text_column)
        texts = documents.select(
            column(id_column).alias("id"), self._text.alias("text")
        )
        digests = texts.select(
            "id",
            text_digest(F.col("text")).alias("digest"),
            F.octet_length("text").alias("bytes"),
        )
        self._members = materialize(digests, "members")

        text_bytes = self._members.agg(F.sum("bytes")).first()[0] or 0
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            math.ceil(text_bytes / chunk_bytes / _CHUNKS_PER_BUCKET), parallelism
        )
        profiler = ChunkProfiler(
            width, Fraction(threshold).limit_denominator(), num_buckets
        )
        self._profiles = materialize(self._profiled(texts, profiler), "profiles")
        self._index = PrefixJoin(self._profiles, profiler.threshold)

    @staticmethod
    def _profiled(df: DataFrame, profiler: ChunkProfiler) -> DataFrame:
        """Build one profile per distinct text. Its unique ``key`` sorts by the text's smallest id, nulls last."""
        chunk_id = F.pmod(
            F.xxhash64("text"), profiler.buckets * _CHUNKS_PER_BUCKET
        ).cast("int")
        partitioned = _repartition_round_robin(
            df.mapInArrow(_deduplicate_batches, df.schema).withColumn(
                "chunk", chunk_id
            ),
            "chunk",
        )
        texts = partitioned.groupBy("chunk", "text").agg(F.min("id").alias("id"))
        requests = texts.groupBy("chunk").applyInArrow(
            lambda table: profiler.ask(table), FREQUENCY_REQUEST_SCHEMA
        )
        frequencies = (
            _repartition_round_robin(requests, "bucket")
            .groupBy("bucket")
            .applyInArrow(aggregate_frequencies, FREQUENCY_RESPONSE_SCHEMA)
        )

        def profile_chunk(
            key: tuple, chunk_texts: pa.Table, chunk_frequencies: pa.Table
        ) -> pa.Table:
            table = chunk_texts.sort_by("digest")
            node_ids = (key[0].as_py() << 32) + np.arange(table.num_rows)
            columns = profiler.profile(
                table["text"].combine_chunks(), chunk_frequencies
            )
            return pa.table(
                {
                    "id": table["id"],
                    "digest": table["digest"],
                    "node": node_ids,
                    **columns,
                }
            )

        schema = StructType(
            [
                texts.schema["id"],
                *StructType.fromDDL(f"digest binary, node long, {PROFILE_SCHEMA}"),
            ]
        )
        chunks = texts.withColumn("digest", text_digest(F.col("text"))).groupBy("chunk")
        profiles = chunks.cogroup(
            _repartition_round_robin(frequencies, "chunk").groupBy("chunk")
        ).applyInArrow(profile_chunk, schema)
        key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "node")
        return profiles.withColumn("key", key).drop("id", "node")

    @cached_property
    def _grouped_texts(self) -> DataFrame:
        """Each distinct text with its component's smallest id and a ``leads`` flag marking the component's root."""
        texts = self._profiles.join(
            self._index.groups().toDF("key", "root"), "key", "left"
        )
        first_id = F.coalesce("root", "key")["id"].alias("first_id")
        return materialize(
            texts.select(
                "digest", "size", first_id, F.col("root").isNull().alias("leads")
            ),
            "groups",
        )

    def _per_document(self, texts: DataFrame, output_column: str) -> DataFrame:
        joined = join_large_lookup(
            self._members, texts.select("digest", "size", "first_id"), "digest"
        )
        first_id = F.when(F.col("size") > 0, F.col("first_id")).otherwise(F.col("id"))
        return joined.select("id", "size", first_id).toDF(
            self._id_column, "n_shingles", output_column
        )

    def components(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        return self._per_document(self._grouped_texts, "component_id")

    def representatives(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``representative``, the smallest id with the same text."""
        return self._per_document(
            self._profiles.withColumn("first_id", F.col("key.id")), "representative"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once, as (left_id, right_id, similarity).

        A cluster of n near-duplicates can produce n^2/2 pairs. ``components`` avoids enumerating them.
        """
        return (
            self._index.links()
            .select("one.id", "other.id", "similarity")
            .toDF("left_id", "right_id", "similarity")
        )

    def one_of_each_group(self) -> DataFrame:
        """Deduplicate the documents, keeping all columns of the row with the smallest id in each component.

        Ties on id and text are broken by the smallest hash of all columns. Texts without words belong to no
        component, so they are kept once per id.
        """
        members = join_large_lookup(self._members, self._grouped_texts, "digest")
        should_keep = (F.col("leads") & F.col("id").eqNullSafe(F.col("first_id"))) | (
            F.col("size") == 0
        )
        key_counts = members.groupBy(
            F.struct("id", "digest").alias("identity"), should_keep.alias("stays")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"),
            "exceptions",
        )

        join_key = F.struct(
            column(self._id_column).alias("id"), text_digest(self._text).alias("digest")
        )
        keyed_df = self._documents.select(
            join_key.alias("identity"), F.struct("*").alias("row")
        )
        keyed_df = join_lookup(keyed_df, duplicate_keys, "identity")
        deduplicated = keyed_df.filter(F.col("stays").isNull()).select("row")
        if not duplicate_keys.filter("stays").isEmpty():
            first_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
            deduplicated = deduplicated.union(
                keyed_df.filter("stays")
                .groupBy("identity")
                .agg(first_row)
                .drop("identity")
            )
        return deduplicated.select("row.*")
