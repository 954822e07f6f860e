"""Subcommands that run streaming jobs on files arriving in a directory."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from tabrisk.cli.options import (
    MODELS,
    OUTPUT,
    RULE_OPTIONS,
    SCHEMA,
    VERSION,
    CommandRegistry,
    Option,
    rules_from_args,
    schema_from_args,
)
from tabrisk.schemas import APPLICATION_SCHEMA
from tabrisk.streaming import jobs
from tabrisk.streaming.file_stream import FileStream

commands = CommandRegistry()

_LOAN_JOBS = {
    "clean": jobs.start_cleaning,
    "default-rates": jobs.start_default_rates,
    "monitor": jobs.start_feed_monitor,
    "risk-features": jobs.start_risk_features,
}
_INPUT_DIR = Option("input", "folder in which the files land")
_STREAM_OPTIONS = (
    Option("progress", "folder in which the job saves how far it has got"),
    Option(
        "--interval",
        'time between batches, such as "1 minute"; without it, stop when caught up',
    ),
    Option(
        "--files-per-batch",
        "the most files in one batch",
        type=int,
        default=FileStream.files_per_batch,
    ),
    Option(
        "--state-partitions",
        "parts of the job's state, fixed by its first start",
        type=int,
    ),
)


def _build_file_stream(spark: SparkSession, args: Namespace) -> FileStream:
    paths = args.input, args.output, args.progress
    return FileStream(
        spark, *paths, args.files_per_batch, args.interval, args.state_partitions
    )


@commands.add(
    "stream",
    _INPUT_DIR,
    OUTPUT,
    *_STREAM_OPTIONS,
    Option(
        "--job",
        "risk-features reads CSV, the others Parquet",
        choices=_LOAN_JOBS,
        required=True,
    ),
    *RULE_OPTIONS,
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on loan files arriving in a directory."""
    start_query = _LOAN_JOBS[args.job]
    if start_query is jobs.start_risk_features:
        start_query = partial(start_query, rules=rules_from_args(args))
    start_query(_build_file_stream(spark, args)).awaitTermination()


@commands.add(
    "stream-scores", _INPUT_DIR, MODELS, OUTPUT, *_STREAM_OPTIONS, SCHEMA, VERSION
)
def _run_stream_scoring(spark: SparkSession, args: Namespace) -> None:
    """Score each loan application once as files arrive in a directory."""
    schema = schema_from_args(args, APPLICATION_SCHEMA)
    jobs.start_scoring(
        _build_file_stream(spark, args), args.models, args.version, schema
    ).awaitTermination()
