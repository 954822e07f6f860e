"""Loaders for the corpus tables, stored as ``<name>.parquet`` in one data directory.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.bounded import ensure_min_partitions
from tabrisk.sources.files import read_files
from tabrisk.sources.tables import table_path


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table."""
    return read_files(spark, table_path(data_dir, name), "parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents with enough partitions to use every core, even from a single small file."""
    return ensure_min_partitions(load_corpus_table(spark, data_dir, "documents"))
