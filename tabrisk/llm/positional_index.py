"""A positional inverted index of a corpus, stored as one Parquet table.

The corpus is split into segments of whole documents. Each row holds the posting list of one word in one
segment, which bounds list length even for the most frequent words and lets segments be searched independently.
Each segment also has a metadata row, with a null word, that stores its document ids and word counts.

Words are sequences of ASCII letters, ASCII digits and any non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabrisk.folders import Folder
from tabrisk.functions.columns import column
from tabrisk.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    run_offsets,
    sort_with_indices,
    slice_texts,
)
from tabrisk.llm.frames import sanitize_text
from tabrisk.llm.phrases import Phrases, PostingLists
from tabrisk.llm.words import NON_ALPHANUMERIC, split_words
from tabrisk.workspace import new_folder_path

SEGMENT_BYTES = 6 * 2**20
BLOCK_BYTES = 2 * 2**20
WINDOW_WORDS = 10


def _build_segment_index(segment_id: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(documents["text"], NON_ALPHANUMERIC)
    terms, positions = sort_with_indices(words.ids)
    offsets = run_offsets(terms)
    # Delta-encode each posting list so it compresses well.
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    doc_metadata = pa.StructArray.from_arrays(
        [documents["id"], np.diff(words.offsets)], ["id", "n_words"]
    )
    return pa.record_batch(
        {
            "segment": np.full(len(offsets), segment_id),
            "word": pa.concat_arrays([words.vocabulary, pa.nulls(1, pa.string())]),
            "gaps": binary_array(gaps, np.append(offsets, offsets[-1])),
            "documents": list_array(
                doc_metadata, np.append(np.zeros_like(offsets), len(doc_metadata))
            ),
        }
    )


def _load_posting_lists(rows: pa.Table, vocabulary: pa.Array) -> PostingLists:
    data, byte_offsets = get_bytes_and_offsets(rows["gaps"].combine_chunks())
    gaps = data.view(np.uint32)
    offsets = byte_offsets // gaps.itemsize
    prefix_sums = np.cumsum(gaps, dtype=np.int64)
    positions = prefix_sums - np.repeat(
        np.append(0, prefix_sums)[offsets[:-1]], np.diff(offsets)
    )
    terms = pc.index_in(rows["word"], vocabulary).to_numpy().astype(np.int64)
    return PostingLists(np.repeat(terms, np.diff(offsets)), positions, len(vocabulary))


def _iter_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Stream non-empty ``items`` to the driver in blocks, flushing each once it reaches ``block_bytes`` of text."""
    block, n_bytes = [], 0
    for item in items.where(F.col("text") != "").toLocalIterator():
        block.append(item)
        n_bytes += len(item.text.encode())
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


class PositionalIndex:
    """A positional index stored at ``path``. Documents are keyed by (``segment``, ``ordinal``), not by id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._rows = spark.read.parquet(path)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every word in ``documents`` and write the result to the new directory ``path``, without a shuffle.

        Null texts are treated as empty. A text longer than ``segment_bytes`` gets its own segment. Rows with
        null or duplicate ids are indexed as separate documents. Other columns are ignored.
        """
        texts = documents.select(
            column(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for chunk in slice_texts(batch["text"], segment_bytes):
                    yield _build_segment_index(next(segment_ids), batch[chunk])

        metadata_type = f"array<struct<id: {texts.schema['id'].dataType.simpleString()}, n_words: long>>"
        texts.mapInArrow(
            index_partition,
            f"segment long, word string, gaps binary, documents {metadata_type}",
        ).write.parquet(path)
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return one (segment, ordinal, id, n_words) row per indexed document."""
        exploded = self._rows.select(
            "segment", F.posexplode("documents").alias("ordinal", "document")
        )
        return exploded.select("segment", "ordinal", "document.*")

    def _search_block(
        self, phrases: Phrases, item_ids: pa.Array, slack: int, schema: str
    ) -> DataFrame:
        def search_segment(segment: pa.Table) -> pa.Table:
            doc_metadata = segment["documents"].combine_chunks().flatten()
            text_offsets = np.append(
                0, np.cumsum(doc_metadata.field("n_words").to_numpy())
            )
            postings = _load_posting_lists(
                segment.filter(segment["word"].is_valid()), phrases.vocabulary
            )
            spans = phrases.find(postings, text_offsets, slack)
            ordinals = np.searchsorted(text_offsets, spans.starts, "right") - 1
            return pa.table(
                {
                    "segment": pa.repeat(segment["segment"][0], len(ordinals)),
                    "ordinal": ordinals.astype(np.int32),
                    "id": doc_metadata.field("id").take(ordinals),
                    "item_id": item_ids.take(spans.items),
                    "start": spans.starts - text_offsets[ordinals],
                    "end": spans.ends - text_offsets[ordinals],
                }
            )

        # Words are never empty, so the empty string is a safe join key for the metadata rows.
        words = pa.table(
            {"wanted": pa.concat_arrays([phrases.vocabulary, pa.array([""])])}
        )
        query_terms = F.broadcast(self._spark.createDataFrame(words))
        index_rows = self._rows.join(
            query_terms, F.coalesce("word", F.lit("")) == F.col("wanted"), "left_semi"
        )
        return index_rows.groupBy("segment").applyInArrow(search_segment, schema)

    def search(
        self,
        items: DataFrame,
        window: int = WINDOW_WORDS,
        slack: int = 0,
        id_column: str = "item_id",
        text_column: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of each item.

        Returns (segment, ordinal, id, item_id, start, end) rows. Shorter items are matched as a single window,
        and items without words never match. ``slack`` is the maximum total number of intervening words per
        window. ``start`` (inclusive) and ``end`` (exclusive) are zero-based word offsets within the document.
        Overlapping matches of the same item row are merged.

        Items are searched in blocks of about ``block_bytes``, which bounds the broadcast size. Only the
        posting lists of the words in a block are shuffled.
        """
        if window < 1 or slack < 0:
            raise ValueError(
                "A window needs at least one word, and slack cannot be negative"
            )
        items = items.select(
            column(id_column).alias("item_id"), sanitize_text(text_column).alias("text")
        )
        id_type = self.documents().schema["id"].dataType
        item_id_type = items.schema["item_id"].dataType
        schema = (
            f"segment long, ordinal int, id {id_type.simpleString()}, "
            f"item_id {item_id_type.simpleString()}, start long, end long"
        )
        path = new_folder_path(self._spark, "matches")
        Folder(self._spark, path).create()
        for block in _iter_blocks(items, block_bytes):
            item_ids, texts = zip(*block)
            phrases = Phrases.windows_of(
                split_words(pa.array(texts), NON_ALPHANUMERIC), window
            )
            matches = self._search_block(
                phrases, pa.array(item_ids, to_arrow_type(item_id_type)), slack, schema
            )
            matches.write.mode("append").parquet(path)
        return self._spark.read.schema(schema).parquet(path)
