"""Corpus pipeline: quality filtering, language filtering, near-deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
only filter rows and leave the columns unchanged. Any column may be null, the input may contain duplicate
rows, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.events import log_stage
from tabrisk.folders import join_path
from tabrisk.llm.decontamination import drop_contaminated
from tabrisk.llm.frames import sanitize_text
from tabrisk.llm.jaccard import JaccardJoin
from tabrisk.llm.language import fit_language_profiles, filter_by_language
from tabrisk.llm.quality import fit_quality_model, filter_by_quality
from tabrisk.llm.tables import load_corpus_table, load_documents
from tabrisk.llm.tokenizing import encode_and_decode, load_bpe, tokenizer_path
from tabrisk.sinks.versions import VersionedTable
from tabrisk.workspace import new_folder_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or rejected by a compression classifier fitted on ``labels``.

    If either class has no training examples, all non-empty documents are kept.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, load_corpus_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column.

    A row's own ``lang`` may be null or incorrect. If no row has a language label, all rows are kept.
    """
    profiles = fit_language_profiles(docs)
    return filter_by_language(docs, profiles) if profiles.languages else docs


def deduplicate_near_matches(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Duplicate rows are kept once. Documents without words never match and are kept.
    """
    return JaccardJoin(docs).one_of_each_group()


def drop_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the encoding round-trips).

    Null or empty text has no tokens. Existing columns with these names, or named ``decoded``, are overwritten.
    """
    encoded_df = encode_and_decode(docs, load_bpe(tokenizer_path()))
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "lossless": F.col("decoded") == sanitize_text("text"),
    }
    return encoded_df.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate_near_matches),
    ("decontamination", drop_benchmark_contamination),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, run_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage to read.

    Results are written to ``run_path``, or to a new shared directory by default. Rerunning with the same
    ``run_path`` resumes a failed run after its last completed stage, so new input requires a new path.
    """
    docs = load_documents(spark, sf_dir)
    run_path = run_path or new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        stage_table = VersionedTable(spark, join_path(run_path, name))
        if stage_table.latest() is None:
            with log_stage(name):
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
