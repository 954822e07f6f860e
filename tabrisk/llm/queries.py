"""Predefined queries that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.decontamination import measure_contamination
from tabrisk.llm.jaccard import JaccardJoin
from tabrisk.llm.known_licences import load_standard_licences
from tabrisk.llm.language import fit_language_profiles, identify_language
from tabrisk.llm.licences import scan_licences
from tabrisk.llm.nearest import nearest_neighbours
from tabrisk.llm.positional_index import PositionalIndex
from tabrisk.llm.quality import fit_quality_model, score_quality
from tabrisk.llm.tables import load_corpus_table, load_documents
from tabrisk.llm.token_counts import TokenCountCache, count_tokens
from tabrisk.llm.tokenizing import encode_and_decode, load_bpe, tokenizer_path
from tabrisk.workspace import new_folder_path

CONTEXT_TOKENS = 1_024


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return true for documents assigned to ``fold`` by the CRC-32 of their id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _sha256_of_list(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cosine neighbours of each id divisible by 50, as (query_id, rank, vec_id, score)."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        load_documents(spark, data_dir), load_bpe(tokenizer_path())
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256_of_list(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and line-level licence notices."""
    return scan_licences(
        load_corpus_table(spark, data_dir, "documents"), load_standard_licences(spark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and class. The ``held_out`` third is excluded from training."""
    documents = load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    scored = score_quality(documents, fit_quality_model(documents, labels))
    return scored.select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens from a cold cache, and flag those over the context limit."""
    cache = TokenCountCache(
        spark, new_folder_path(spark, "token-cache"), tokenizer_path()
    )
    counts = count_tokens(load_documents(spark, data_dir), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the minimum id in its component (Jaccard >= 0.85)."""
    return JaccardJoin(
        load_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a count and digest of the matched items."""
    index = PositionalIndex.build(
        load_documents(spark, data_dir), new_folder_path(spark, "index")
    )
    return measure_contamination(
        index, load_corpus_table(spark, data_dir, "benchmark")
    ).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. The ``held_out`` quarter is excluded from training."""
    documents = load_documents(spark, data_dir)
    predictions = identify_language(
        documents, fit_language_profiles(documents.filter(~_is_held_out(4, 2)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), "lang_pred", "score"
    )
