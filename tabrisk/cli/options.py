"""Subcommand registration and shared CLI options."""

import inspect
from argparse import BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabrisk.formats import FILE_FORMATS
from tabrisk.operators.risk import RiskRules
from tabrisk.sinks.warehouse import Warehouse
from tabrisk.sources.delimited import CsvDialect
from tabrisk.sources.files import read_files

Job = Callable[[SparkSession, Namespace], None]


class Option:
    """A CLI argument definition, passed to ``add_argument``."""

    def __init__(self, name: str, description: str, **settings: object) -> None:
        default_suffix = " (default: %(default)s)" if "default" in settings else ""
        self.name = name
        self.settings = {"help": description + default_suffix, **settings}


@dataclass(frozen=True)
class Command:
    """A subcommand and its handler."""

    name: str
    summary: str
    options: Sequence[Option]
    run: Job


class CommandRegistry(list[Command]):
    """The subcommands registered by a module."""

    def add(self, name: str, *options: Option) -> Callable[[Job], Job]:
        """Return a decorator that registers a function as a subcommand, using its docstring as the help text."""

        def register(handler: Job) -> Job:
            self.append(Command(name, inspect.getdoc(handler), options, handler))
            return handler

        return register


def parse_key_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_KWARGS = {
    "type": parse_key_value,
    "action": "append",
    "metavar": "KEY=VALUE",
}


def build_dialect_options(defaults: CsvDialect) -> tuple[Option, ...]:
    """Build the CLI options for CSV input, taking default values from the given dialect."""
    multiline_kwargs = {"action": BooleanOptionalAction, "default": defaults.multi_line}
    return (
        Option(
            "--separator", "between the fields of CSV input", default=defaults.separator
        ),
        Option("--quote", "around the fields of CSV input", default=defaults.quote),
        Option(
            "--multi-line",
            "quoted fields may hold line breaks; each file is then read by one task",
            **multiline_kwargs
        ),
        Option(
            "--csv-option",
            "a further option of Spark's reader, such as encoding",
            **_KEY_VALUE_KWARGS
        ),
    )


INPUT = Option("input", "file or folder to read")
OUTPUT = Option("output", "folder to write")
MODELS = Option("models", "folder of numbered model versions")
VERSION = Option(
    "--version", "the model version to use instead of the current one", type=int
)
FORMAT = Option(
    "--format", "file format of the input", choices=FILE_FORMATS, default="parquet"
)
SCHEMA = Option(
    "--schema",
    'the input\'s columns if not the usual ones, as in "id string, fico int"',
)
DIALECT_OPTIONS = build_dialect_options(CsvDialect())
READ_OPTIONS = (FORMAT, SCHEMA, *DIALECT_OPTIONS)
WAREHOUSE_OPTIONS = (
    Option(
        "--column-types", 'database types for a new table, as in "name VARCHAR(2000)"'
    ),
    Option(
        "--jdbc-option",
        "a JDBC property; credentials belong in the environment",
        **_KEY_VALUE_KWARGS
    ),
    Option(
        "--connections",
        "the most connections at once",
        type=int,
        default=Warehouse.connections,
    ),
)
RULE_OPTIONS = (
    Option(
        "--purposes", "the purposes to watch", nargs="+", default=RiskRules.purposes
    ),
    Option(
        "--rate-edges",
        "where the rate bands meet",
        nargs=2,
        type=float,
        default=RiskRules.rate_edges,
    ),
    Option(
        "--dti-limit",
        "a higher dti is high risk",
        type=float,
        default=RiskRules.dti_limit,
    ),
    Option(
        "--fico-limit",
        "a lower fico is high risk",
        type=float,
        default=RiskRules.fico_limit,
    ),
    Option(
        "--util-limit",
        "a higher revol_util is high risk",
        type=float,
        default=RiskRules.util_limit,
    ),
)


def schema_from_args(
    args: Namespace, default_schema: StructType | None
) -> StructType | None:
    """Parse the ``--schema`` DDL string, falling back to ``default_schema`` if it is not set."""
    return StructType.fromDDL(args.schema) if args.schema else default_schema


def dialect_from_args(args: Namespace) -> CsvDialect:
    """Build a CSV dialect from the ``DIALECT_OPTIONS`` arguments."""
    return CsvDialect(
        args.separator, args.quote, args.multi_line, dict(args.csv_option or [])
    )


def warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    """Configure a warehouse from the environment, with overrides from the ``WAREHOUSE_OPTIONS`` arguments."""
    warehouse = Warehouse.from_environment(spark)
    options = {**warehouse.options, **dict(args.jdbc_option or [])}
    return replace(
        warehouse,
        options=options,
        column_types=args.column_types,
        connections=args.connections,
    )


def read_input(
    spark: SparkSession, args: Namespace, default_schema: StructType | None
) -> DataFrame:
    """Read the input path using the ``READ_OPTIONS`` arguments."""
    return read_files(
        spark,
        args.input,
        args.format,
        schema_from_args(args, default_schema),
        dialect=dialect_from_args(args),
    )


def rules_from_args(args: Namespace) -> RiskRules:
    """Build risk rules from the ``RULE_OPTIONS`` arguments."""
    return RiskRules(
        purposes=tuple(args.purposes),
        rate_edges=tuple(args.rate_edges),
        dti_limit=args.dti_limit,
        fico_limit=args.fico_limit,
        util_limit=args.util_limit,
    )
