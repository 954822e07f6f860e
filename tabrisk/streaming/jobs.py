"""Streaming jobs. Each reuses the batch operators and matches the batch result for any micro-batch split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabrisk.functions.columns import column
from tabrisk.models.forest import input_names
from tabrisk.models.registry import ModelRegistry
from tabrisk.operators.cleaning import filter_valid_category, normalize_category
from tabrisk.operators.conversion import cast_text_columns
from tabrisk.operators.quality import daily_feed_metrics
from tabrisk.operators.rates import default_rates
from tabrisk.operators.risk import RiskRules, watchlist_loan_features
from tabrisk.plans.scoring import predict_applications
from tabrisk.schemas import (
    APPLICATION_SCHEMA,
    APPLICATION_ID,
    LABEL,
    LOAN_FEED_SCHEMA,
    LOAN_RECORD_SCHEMA,
    PURPOSE,
    RATE,
    as_text,
)
from tabrisk.sources.delimited import parse_lines
from tabrisk.sources.lines import LINE_SCHEMA, LINE_OPTIONS, mark_first_lines
from tabrisk.streaming.file_stream import FileStream
from tabrisk.streaming.repeats import deduplicate_stream, row_digest


def _read_cleaned_loans(stream: FileStream, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` of the cleaned feed. Rows are hashed before cleaning to deduplicate on raw values."""
    hashed_df = stream.read(LOAN_FEED_SCHEMA).select(
        *columns, row_digest(LOAN_FEED_SCHEMA).alias("_digest")
    )
    return deduplicate_stream(filter_valid_category(hashed_df), "_digest").drop(
        "_digest"
    )


def start_cleaning(stream: FileStream) -> StreamingQuery:
    """Append deduplicated loans with a valid purpose to the output."""
    return stream.append(_read_cleaned_loans(stream, LOAN_FEED_SCHEMA.names))


def start_default_rates(stream: FileStream) -> StreamingQuery:
    """Maintain a table of default rates by purpose."""
    return stream.keep_up_to_date(
        default_rates(_read_cleaned_loans(stream, [PURPOSE, LABEL]))
    )


def start_feed_monitor(stream: FileStream) -> StreamingQuery:
    """Maintain a table of daily feed metrics. State is only one row per day, so late data is never dropped."""
    return stream.keep_up_to_date(daily_feed_metrics(stream.read(LOAN_FEED_SCHEMA)))


def start_risk_features(
    stream: FileStream, rules: RiskRules = RiskRules()
) -> StreamingQuery:
    """Append risk features for incoming loan CSV files. Duplicates are kept, and rates may be percentages."""
    raw_df = parse_lines(
        mark_first_lines(stream.read(LINE_SCHEMA, "text", LINE_OPTIONS)),
        as_text(LOAN_RECORD_SCHEMA),
    )
    loans = cast_text_columns(normalize_category(raw_df), LOAN_RECORD_SCHEMA, [RATE])
    return stream.append(watchlist_loan_features(loans, rules))


def start_scoring(
    stream: FileStream,
    model_path: str,
    version: int | None = None,
    schema: StructType = APPLICATION_SCHEMA,
) -> StreamingQuery:
    """Append a score for each new application, using a saved model loaded before the query starts."""
    model = ModelRegistry(stream.spark, model_path).load(version)
    applications = stream.read(schema).select(
        APPLICATION_ID, *map(column, input_names(model))
    )
    return stream.append(
        predict_applications(model, deduplicate_stream(applications, APPLICATION_ID))
    )
