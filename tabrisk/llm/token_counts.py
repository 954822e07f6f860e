"""Cached token counting, so each distinct text is encoded only once per tokenizer.

The cache is a Parquet table of (text digest, count), partitioned by the digest of the tokenizer file.
"""

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.events import log_event
from tabrisk.folders import Folder, join_path
from tabrisk.functions.columns import column
from tabrisk.llm.arrays import slice_texts
from tabrisk.llm.bpe import ByteBpe, UnsupportedTokenizer
from tabrisk.llm.frames import (
    join_large_lookup,
    materialize,
    text_digest,
    sanitize_text,
)
from tabrisk.llm.key_filter import FILTER_WORDS, BloomFilter
from tabrisk.llm.tokenizing import BATCH_BYTES
from tabrisk.workspace import checkpoint_dataframe


def _load_json_counter(content: bytes) -> Callable[[pa.Array], list[int]]:
    try:
        bpe = ByteBpe.from_json(content)
        return lambda texts: bpe.encode(texts).value_lengths().to_pylist()
    except UnsupportedTokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text.as_py(), add_special_tokens=False))
            for text in texts
        ]


def _load_sentencepiece_counter(content: bytes) -> Callable[[pa.Array], list[int]]:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(tokenizer.encode(text.as_py())) for text in texts]


_COUNTER_LOADERS = {".json": _load_json_counter, ".model": _load_sentencepiece_counter}


class TokenCountCache:
    """Token counts cached under ``path`` for one tokenizers ``.json`` or sentencepiece ``.model`` file.

    The cache is append-only and a digest's count never changes, so failed or overlapping runs can leave
    duplicate rows but never incorrect ones.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer_path: str) -> None:
        tokenizer_file = Path(tokenizer_path)
        if tokenizer_file.suffix not in _COUNTER_LOADERS:
            raise ValueError(
                f"The tokenizer file must end in {' or '.join(_COUNTER_LOADERS)}"
            )
        self._spark = spark
        self._content = tokenizer_file.read_bytes()
        self._suffix = tokenizer_file.suffix
        self._folder = join_path(
            path, f"tokenizer={hashlib.sha256(self._content).hexdigest()}"
        )

    def counts(self) -> DataFrame:
        """Return one (digest, n_tokens) row per cached text."""
        Folder(self._spark, self._folder).create()
        cached = self._spark.read.schema("digest binary, n_tokens long").parquet(
            self._folder
        )
        return cached.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def add(self, texts: DataFrame) -> None:
        """Encode (digest, text) rows and append their token counts to the cache."""
        load_counter = _COUNTER_LOADERS[self._suffix]
        content = self._content

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counter = None
            for batch in batches:
                counter = counter or load_counter(content)
                for rows in slice_texts(batch["text"], BATCH_BYTES):
                    counts = pa.array(counter(batch["text"][rows]), pa.int64())
                    yield pa.record_batch(
                        {"digest": batch["digest"][rows], "n_tokens": counts}
                    )

        texts.mapInArrow(count_batch_tokens, "digest binary, n_tokens long").write.mode(
            "append"
        ).parquet(self._folder)


def _get_distinct_cache_misses(
    texts: DataFrame, digest_stats: DataFrame, filter_words: int
) -> DataFrame:
    """Return one row of ``texts`` for each digest flagged as ``missing`` in ``digest_stats``.

    Bloom filters let texts that are definitely unique and uncached bypass the shuffle, and drop definite
    cache hits map-side. Only the remaining texts are shuffled for deduplication and an exact semi join.
    """
    cached_or_duplicate = BloomFilter(
        digest_stats.filter(~F.col("missing") | (F.col("count") > 1)),
        "digest",
        filter_words,
    )
    ambiguous = checkpoint_dataframe(
        cached_or_duplicate.possible_members(digest_stats.filter("missing")).select(
            "digest"
        )
    )
    candidates = BloomFilter(ambiguous, "digest", filter_words).possible_members(
        cached_or_duplicate.possible_members(texts)
    )
    confirmed_misses = candidates.dropDuplicates(["digest"]).join(
        ambiguous, "digest", "left_semi"
    )
    return cached_or_duplicate.certain_strangers(texts).unionByName(confirmed_misses)


def count_tokens(
    documents: DataFrame,
    cache: TokenCountCache,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return (id, n_bytes, n_tokens) for each input row. Only distinct texts not in ``cache`` are encoded.

    A null text is treated as empty and has no tokens. If given, ``normalise`` is applied before hashing,
    measuring and encoding, for example to standardize line endings. Texts are not truncated and no BOS or
    EOS tokens are added. Null and duplicate ids pass through, and other columns are ignored.

    Two Bloom filters of at most ``filter_words`` words avoid shuffling most texts. They saturate above
    roughly 20 digests per word, which affects performance but not the counts.
    """
    text = (
        normalise(sanitize_text(text_column))
        if normalise
        else sanitize_text(text_column)
    )
    texts = documents.select(column(id_column).alias("id"), text.alias("text"))
    texts = texts.withColumn("digest", text_digest(F.col("text")))
    keys = materialize(
        texts.select(
            "id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        ),
        "digests",
    )

    joined = keys.groupBy("digest").count().join(cache.counts(), "digest", "left")
    digest_stats = checkpoint_dataframe(
        joined.select("digest", "count", F.col("n_tokens").isNull().alias("missing"))
    )
    n_misses = digest_stats.filter("missing").count()
    log_event("token_cache_misses", texts=n_misses)
    if n_misses:
        cache.add(
            _get_distinct_cache_misses(texts.drop("id"), digest_stats, filter_words)
        )

    with_counts = join_large_lookup(keys, cache.counts(), "digest")
    return with_counts.select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
