"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.llm.frames import text_digest, sanitize_text
from tabrisk.llm.key_filter import FILTER_WORDS, BloomFilter
from tabrisk.llm.positional_index import BLOCK_BYTES, WINDOW_WORDS, PositionalIndex
from tabrisk.operators.lookup import join_lookup
from tabrisk.workspace import checkpoint_dataframe, scratch_folder

_DOCUMENT_KEY = ["segment", "ordinal"]


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``id``, ``n_words``, ``n_hit`` (matched word count) and sorted ``item_ids`` for each indexed row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words in overlapping matches are counted once, and item
    ids are deduplicated. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``. Null
    and empty texts have no words, and an empty benchmark matches nothing. The index is scanned once per
    ``block_bytes`` of benchmark text.
    """
    preceding_rows = (
        Window.partitionBy(_DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    spans = index.search(benchmark, window, slack, block_bytes=block_bytes).withColumn(
        "newly_hit", new_hit_count
    )
    hits = spans.groupBy(_DOCUMENT_KEY).agg(
        F.sum("newly_hit").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(hits, _DOCUMENT_KEY, "left")
        .select(
            "id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = 0,
    text_column: str = "text",
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return the rows that match no benchmark window, with all columns unchanged.

    Matching uses only the text, so ids may be null or duplicated. Texts without words are kept. Rows ruled out
    by a Bloom filter of at most ``filter_words`` 64-bit words skip the exact join and are never shuffled.
    """
    digest = text_digest(sanitize_text(text_column)).alias("id")
    with scratch_folder(documents.sparkSession, "index") as path:
        index = PositionalIndex.build(
            documents.select(digest, column(text_column).alias("text")), path, "id"
        )
        contaminated = checkpoint_dataframe(
            index.search(benchmark, window, slack)
            .select("id", F.lit(1).alias("hit"))
            .distinct()
        )
    keyed_df = documents.select(digest, F.struct("*").alias("row"))
    bloom_filter = BloomFilter(contaminated, "id", filter_words)
    candidates = join_lookup(
        checkpoint_dataframe(bloom_filter.possible_members(keyed_df)),
        contaminated,
        "id",
    )
    false_positives = candidates.filter(F.col("hit").isNull()).select("row")
    return (
        bloom_filter.certain_strangers(keyed_df)
        .select("row")
        .union(false_positives)
        .select("row.*")
    )
