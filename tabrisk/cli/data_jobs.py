"""Subcommands that validate, clean, aggregate and write loan and ledger data."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tabrisk.cli.options import (
    DIALECT_OPTIONS,
    FORMAT,
    INPUT,
    OUTPUT,
    READ_OPTIONS,
    RULE_OPTIONS,
    SCHEMA,
    WAREHOUSE_OPTIONS,
    CommandRegistry,
    Option,
    dialect_from_args,
    rules_from_args,
    schema_from_args,
    warehouse_from_args,
    build_dialect_options,
    read_input,
)
from tabrisk.formats import FILE_FORMATS
from tabrisk.operators.cleaning import clean_loans
from tabrisk.operators.quality import QualityThresholds
from tabrisk.plans import gates, ledger_etl, loan_etl
from tabrisk.schemas import LOAN_FEED_SCHEMA, LOAN_RECORD_SCHEMA, as_text
from tabrisk.sinks.buckets import BucketedTable
from tabrisk.sinks.monthly import append_delivery, write_by_month
from tabrisk.sinks.upsert import initialize_table, merge_delivery
from tabrisk.sinks.warehouse import APPEND, REPLACE
from tabrisk.sources.files import read_files

commands = CommandRegistry()

_TABLE = Option("table", "name of the warehouse table")
_LOAD_ID = Option(
    "--load-id", "a name for this load, so that running it again changes nothing"
)
_LEDGER_READ_OPTIONS = (FORMAT, *build_dialect_options(ledger_etl.LEDGER_DIALECT))


def _get_read_kwargs(args: Namespace) -> dict[str, object]:
    return {
        "schema": schema_from_args(args, LOAN_RECORD_SCHEMA),
        "dialect": dialect_from_args(args),
    }


@commands.add("loan-etl", INPUT, OUTPUT, SCHEMA, *DIALECT_OPTIONS, *RULE_OPTIONS)
def _run_loan_etl(spark: SparkSession, args: Namespace) -> None:
    """Clean loan CSV files and write risk features and default rates as Parquet."""
    loan_etl.run_loan_etl(
        spark, args.input, args.output, rules_from_args(args), **_get_read_kwargs(args)
    )


@commands.add("text-risk", INPUT, OUTPUT, *READ_OPTIONS, *RULE_OPTIONS)
def _run_text_risk(spark: SparkSession, args: Namespace) -> None:
    """Clean and cast loans whose columns are all strings, and write their risk features."""
    loan_etl.run_text_risk(
        read_input(spark, args, as_text(LOAN_RECORD_SCHEMA)),
        args.output,
        rules_from_args(args),
    )


@commands.add(
    "basic-risk",
    INPUT,
    OUTPUT,
    SCHEMA,
    *DIALECT_OPTIONS,
    *RULE_OPTIONS,
    Option(
        "--single-file",
        "write one CSV file instead of one per task",
        action="store_true",
    ),
)
def _run_basic_risk(spark: SparkSession, args: Namespace) -> None:
    """Write risk features for loan CSV files as CSV, without normalising loan purposes."""
    rules = rules_from_args(args)
    loan_etl.run_basic_risk(
        spark,
        args.input,
        args.output,
        rules,
        single_file=args.single_file,
        **_get_read_kwargs(args),
    )


@commands.add(
    "basic-rates", INPUT, OUTPUT, SCHEMA, *DIALECT_OPTIONS, *WAREHOUSE_OPTIONS
)
def _run_basic_rates(spark: SparkSession, args: Namespace) -> None:
    """Compute default rates from loan CSV files and write them to CSV and the warehouse."""
    loan_etl.run_basic_rates(
        spark,
        args.input,
        args.output,
        warehouse_from_args(spark, args),
        **_get_read_kwargs(args),
    )


@commands.add(
    "resumable-etl",
    INPUT,
    Option("output", "a folder for this input alone"),
    *READ_OPTIONS,
    *RULE_OPTIONS,
)
def _run_resumable_etl(spark: SparkSession, args: Namespace) -> None:
    """Write cleaned loans, risk features and default rates, skipping stages completed by a previous run."""
    loan_etl.run_restartable_etl(
        read_input(spark, args, LOAN_FEED_SCHEMA), args.output, rules_from_args(args)
    )


@commands.add("clean", INPUT, OUTPUT, *READ_OPTIONS)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean and write a loan feed, logging the number of rows dropped at each stage."""
    loan_etl.run_measured_cleaning(
        read_input(spark, args, LOAN_FEED_SCHEMA), args.output
    )


@commands.add(
    "check",
    INPUT,
    OUTPUT,
    *READ_OPTIONS,
    Option(
        "--min-rows",
        "the fewest rows allowed",
        type=int,
        default=QualityThresholds.min_rows,
    ),
    Option(
        "--max-null-share",
        "allowed in each column",
        type=float,
        default=QualityThresholds.max_null_share,
    ),
    Option("--enforce", "end with an error if a check fails", action="store_true"),
)
def _check_quality(spark: SparkSession, args: Namespace) -> None:
    """Validate a loan feed's row count and null rates, and write the results."""
    feed_df = read_input(spark, args, LOAN_RECORD_SCHEMA)
    thresholds = QualityThresholds(args.min_rows, args.max_null_share)
    gates.run_quality_gate(
        feed_df, args.output, feed_df.columns, thresholds, enforce=args.enforce
    )


@commands.add(
    "quarantine",
    Option("input", "Parquet table of file_name, line_no and line_text"),
    Option("accepted", "folder for the sound records"),
    Option("rejected", "folder for the malformed lines"),
)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Parse archived CSV lines into typed loans and quarantine malformed lines with a rejection reason."""
    gates.run_quarantine(
        read_files(spark, args.input, "parquet"), args.accepted, args.rejected
    )


@commands.add(
    "store-by-month",
    INPUT,
    OUTPUT,
    *READ_OPTIONS,
    Option(
        "--add", "add what the table lacks instead of replacing it", action="store_true"
    ),
)
def _write_by_month(spark: SparkSession, args: Namespace) -> None:
    """Clean a loan feed and write it partitioned by issue year and month."""
    write_fn = append_delivery if args.add else write_by_month
    write_fn(clean_loans(read_input(spark, args, LOAN_FEED_SCHEMA)), args.output)


@commands.add(
    "merge-latest",
    INPUT,
    Option("output", "folder of the versioned table"),
    *READ_OPTIONS,
    Option(
        "--buckets",
        "the hash buckets of a new table; a merge rewrites only those that change",
        type=int,
    ),
)
def _upsert_latest(spark: SparkSession, args: Namespace) -> None:
    """Upsert a loan feed into a table, keeping the latest record for each loan."""
    table = BucketedTable(spark, args.output)
    feed_df = read_input(spark, args, LOAN_FEED_SCHEMA)
    if table.latest() is None:
        initialize_table(table, feed_df, "id", "updated_at", args.buckets)
    else:
        merge_delivery(table, feed_df, "id", "updated_at")


@commands.add(
    "ledger-export",
    INPUT,
    OUTPUT,
    *_LEDGER_READ_OPTIONS,
    Option(
        "--output-format",
        "file format of the output",
        choices=FILE_FORMATS,
        default="parquet",
    ),
)
def _export_ledger(spark: SparkSession, args: Namespace) -> None:
    """Enrich a ledger and write it to a directory."""
    formats = args.format, args.output_format
    ledger_etl.run_ledger_to_files(
        spark, args.input, args.output, *formats, dialect_from_args(args)
    )


@commands.add(
    "ledger-load", INPUT, _TABLE, *_LEDGER_READ_OPTIONS, *WAREHOUSE_OPTIONS, _LOAD_ID
)
def _load_ledger(spark: SparkSession, args: Namespace) -> None:
    """Enrich a ledger and append it to a warehouse table."""
    ledger_df = ledger_etl.read_ledger(
        spark, args.input, args.format, dialect_from_args(args)
    )
    ledger_etl.run_ledger_to_warehouse(
        ledger_df, warehouse_from_args(spark, args), args.table, args.load_id
    )


@commands.add(
    "bulk-load",
    INPUT,
    _TABLE,
    Option("staging", "folder that the warehouse can read"),
    *READ_OPTIONS,
    Option(
        "--mode",
        "what becomes of the table's rows",
        choices=(APPEND, REPLACE),
        required=True,
    ),
    *WAREHOUSE_OPTIONS,
    _LOAD_ID,
)
def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Stage any table as files with a manifest, and bulk load them into the warehouse."""
    df = read_input(spark, args, None)
    warehouse_from_args(spark, args).bulk_load(
        df, args.table, args.mode, args.staging, args.load_id
    )
