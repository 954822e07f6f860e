"""CLI subcommands for the corpus operators. Tables are read and written as Parquet."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabrisk.cli import run_command
from tabrisk.cli.options import CommandRegistry, Option
from tabrisk.llm import jaccard, quality, url_filter, warc
from tabrisk.llm.decontamination import measure_contamination
from tabrisk.llm.known_licences import read_licences, load_standard_licences
from tabrisk.llm.language import (
    LanguageProfiles,
    fit_language_profiles,
    identify_language,
)
from tabrisk.llm.licences import scan_licences
from tabrisk.llm.nearest import nearest_neighbours
from tabrisk.llm.positional_index import BLOCK_BYTES, WINDOW_WORDS, PositionalIndex
from tabrisk.llm.saved_models import load_model, save_model
from tabrisk.llm.token_counts import TokenCountCache, count_tokens
from tabrisk.llm.tokenizing import decode_tokens, encode_texts, load_bpe
from tabrisk.sources.files import read_written_files

commands = CommandRegistry()

_DOCUMENTS = Option("documents", "table with doc_id and text")
_OUTPUT = Option("output", "new folder for the result")
_MODELS = Option("models", "folder of fitted models, one of each kind")
_TOKENIZER = Option("tokenizer", "tokenizer file")
_JOIN_RESULTS = {
    "components": jaccard.JaccardJoin.components,
    "pairs": jaccard.JaccardJoin.pairs,
    "representatives": jaccard.JaccardJoin.representatives,
    "documents": jaccard.JaccardJoin.one_of_each_group,
}


@commands.add(
    "nearest",
    Option("queries", "table with vec_id and embedding"),
    Option("candidates", "table with vec_id and embedding"),
    _OUTPUT,
    Option("-k", "neighbours per query", type=int, default=5),
)
def _find_nearest(spark: SparkSession, args: Namespace) -> None:
    """Find each query's nearest neighbours by cosine similarity."""
    queries = read_written_files(spark, args.queries)
    candidates = read_written_files(spark, args.candidates)
    nearest_neighbours(queries, candidates, args.k).write.parquet(args.output)


@commands.add("encode", _DOCUMENTS, _TOKENIZER, _OUTPUT)
def _encode(spark: SparkSession, args: Namespace) -> None:
    """Encode each text as BPE token ids."""
    encode_texts(
        read_written_files(spark, args.documents), load_bpe(args.tokenizer)
    ).drop("text").write.parquet(args.output)


@commands.add("decode", Option("encoded", "table with token_ids"), _TOKENIZER, _OUTPUT)
def _decode(spark: SparkSession, args: Namespace) -> None:
    """Decode each list of token ids to text."""
    decoded = decode_tokens(
        read_written_files(spark, args.encoded), load_bpe(args.tokenizer)
    )
    decoded.drop("token_ids").write.parquet(args.output)


@commands.add(
    "count-tokens",
    _DOCUMENTS,
    _TOKENIZER,
    Option("cache", "folder of earlier counts"),
    _OUTPUT,
)
def _count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Count each document's tokens, encoding only uncached texts."""
    cache = TokenCountCache(spark, args.cache, args.tokenizer)
    count_tokens(read_written_files(spark, args.documents), cache).write.parquet(
        args.output
    )


@commands.add(
    "licences",
    _DOCUMENTS,
    _OUTPUT,
    Option("--catalogue", "folder of further <licence>.txt files"),
)
def _scan_licences(spark: SparkSession, args: Namespace) -> None:
    """Scan documents for licence texts and licence notices."""
    known_licences = load_standard_licences(spark)
    if args.catalogue:
        known_licences = known_licences.union(read_licences(spark, args.catalogue))
    scan_licences(
        read_written_files(spark, args.documents), known_licences
    ).write.parquet(args.output)


@commands.add(
    "fit-quality",
    _DOCUMENTS,
    Option("labels", "table with doc_id and quality, 0 or 1"),
    _MODELS,
    Option(
        "--max-examples",
        "the most texts of each class to learn from",
        type=int,
        default=quality.MAX_EXAMPLES,
    ),
)
def _fit_quality(spark: SparkSession, args: Namespace) -> None:
    """Fit a text quality classifier on labelled documents."""
    documents = read_written_files(spark, args.documents)
    labels = read_written_files(spark, args.labels)
    save_model(
        spark,
        quality.fit_quality_model(documents, labels, max_examples=args.max_examples),
        args.models,
    )


@commands.add("quality", _DOCUMENTS, _MODELS, _OUTPUT)
def _score_quality(spark: SparkSession, args: Namespace) -> None:
    """Score every document's quality."""
    model = load_model(spark, quality.QualityModel, args.models)
    predictions = quality.score_quality(
        read_written_files(spark, args.documents), model
    )
    predictions.select("doc_id", "score", "predicted").write.parquet(args.output)


@commands.add("fit-languages", Option("examples", "table with text and lang"), _MODELS)
def _fit_languages(spark: SparkSession, args: Namespace) -> None:
    """Fit a profile for each language in the training examples."""
    save_model(
        spark,
        fit_language_profiles(read_written_files(spark, args.examples)),
        args.models,
    )


@commands.add("languages", _DOCUMENTS, _MODELS, _OUTPUT)
def _identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Identify every document's language using the fitted profiles."""
    profiles = load_model(spark, LanguageProfiles, args.models)
    predictions = identify_language(read_written_files(spark, args.documents), profiles)
    predictions.select("doc_id", "lang_pred", "score").write.parquet(args.output)


@commands.add(
    "fit-urls", Option("labels", "table with url and verdict, allow or block"), _MODELS
)
def _fit_urls(spark: SparkSession, args: Namespace) -> None:
    """Fit an allow/block classifier on labelled URLs."""
    save_model(
        spark,
        url_filter.fit_url_model(read_written_files(spark, args.labels)),
        args.models,
    )


@commands.add(
    "urls",
    Option("pages", "table with page_id and url"),
    _MODELS,
    _OUTPUT,
    Option("--allow", "rules that override the model", nargs="+", metavar="HOST/PATH"),
    Option("--block", "rules that override the model", nargs="+", metavar="HOST/PATH"),
)
def _classify_urls(spark: SparkSession, args: Namespace) -> None:
    """Classify every page as allowed or blocked based on its URL."""
    rules = [
        url_filter.UrlRule(verdict, host, slash + path)
        for verdict in (url_filter.ALLOW, url_filter.BLOCK)
        for host, slash, path in (
            rule.partition("/") for rule in getattr(args, verdict) or []
        )
    ]
    model = load_model(spark, url_filter.UrlModel, args.models)
    url_filter.classify_urls(
        read_written_files(spark, args.pages), model, rules
    ).write.parquet(args.output)


@commands.add(
    "near-duplicates",
    _DOCUMENTS,
    _OUTPUT,
    Option("--width", "words per shingle", type=int, default=jaccard.SHINGLE_WORDS),
    Option(
        "--threshold",
        "the least Jaccard similarity of a link",
        type=float,
        default=jaccard.THRESHOLD,
    ),
    Option(
        "--result",
        "documents keeps one of each group",
        choices=_JOIN_RESULTS,
        default="components",
    ),
    Option(
        "--chunk-bytes",
        "text that a task holds at a time",
        type=int,
        default=jaccard.CHUNK_BYTES,
    ),
)
def _find_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Find near-duplicate documents by the Jaccard similarity of their shingles."""
    documents = read_written_files(spark, args.documents)
    join = jaccard.JaccardJoin(
        documents, args.width, args.threshold, chunk_bytes=args.chunk_bytes
    )
    _JOIN_RESULTS[args.result](join).write.parquet(args.output)


@commands.add("index", _DOCUMENTS, Option("index", "new folder for the index"))
def _index(spark: SparkSession, args: Namespace) -> None:
    """Build and save a positional index of the documents for reuse across benchmark checks."""
    PositionalIndex.build(read_written_files(spark, args.documents), args.index)


@commands.add(
    "contamination",
    Option("index", "folder of a stored index"),
    Option("benchmark", "table with item_id and text"),
    _OUTPUT,
    Option(
        "--window",
        "consecutive words that make a match",
        type=int,
        default=WINDOW_WORDS,
    ),
    Option("--slack", "other words allowed within a match", type=int, default=0),
    Option(
        "--block-bytes",
        "benchmark text searched in one pass over the index",
        type=int,
        default=BLOCK_BYTES,
    ),
)
def _report_contamination(spark: SparkSession, args: Namespace) -> None:
    """Report how much of each indexed document overlaps with a benchmark."""
    index = PositionalIndex(spark, args.index)
    benchmark = read_written_files(spark, args.benchmark)
    report = measure_contamination(
        index, benchmark, args.window, args.slack, args.block_bytes
    )
    report.withColumnRenamed("id", "doc_id").write.parquet(args.output)


@commands.add(
    "arc-to-warc",
    Option("input", "ARC file or folder of them"),
    _OUTPUT,
    Option(
        "--revisit-from",
        "least bytes of a revisited payload",
        type=int,
        default=warc.MIN_REVISIT_BYTES,
    ),
    Option(
        "--compression", "of the WARC files", choices=("none", "gzip"), default="none"
    ),
    Option(
        "--file-bytes",
        "most bytes of records in a WARC file",
        type=int,
        default=warc.FILE_BYTES,
    ),
)
def _arc_to_warc(spark: SparkSession, args: Namespace) -> None:
    """Convert legacy ARC web archives to WARC."""
    archives = spark.read.format("binaryFile").load(args.input)
    warc.convert_arc(
        archives,
        args.output,
        args.revisit_from,
        compression=args.compression,
        file_bytes=args.file_bytes,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    run_command("tabrisk.llm", commands, argv)
