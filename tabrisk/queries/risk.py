"""Risk features and default rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.dates import month_label
from tabrisk.operators.cleaning import clean_loans, union_tables
from tabrisk.operators.conversion import cast_text_columns
from tabrisk.operators.evaluation import class_metrics, outcome_counts
from tabrisk.operators.rates import default_rates, default_rates_with_median
from tabrisk.operators.risk import (
    sweep_risk_limits,
    watchlist_loan_features,
    with_risk_features,
)
from tabrisk.queries.common import load_cleaned_loans
from tabrisk.schemas import LABEL, LOAN_FIELDS, LOAN_RECORD_SCHEMA, PURPOSE, RATE
from tabrisk.sources.archive import archived_loans
from tabrisk.sources.tables import load_table


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned educational and small-business loans with income ratio, rate band and high-risk flag."""
    return watchlist_loan_features(load_cleaned_loans(spark, data_dir))


def risk_limits_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans and defaults flagged by the high-risk rule for each of 27 threshold combinations."""
    return sweep_risk_limits(
        load_cleaned_loans(spark, data_dir), (15, 20, 25), (660, 700, 740), (70, 80, 90)
    )


def risk_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the high-risk flag as a predictor of default, with counts, precision and recall per purpose."""
    features_df = with_risk_features(load_cleaned_loans(spark, data_dir))
    scores = features_df.withColumnsRenamed(
        {LABEL: "label", "high_risk_borrower": "prediction"}
    )
    positive_metrics = class_metrics(1)
    return outcome_counts(scores, [PURPOSE]).withColumns(
        {name: positive_metrics[name] for name in ("precision", "recall")}
    )


def default_rate_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by purpose, with sample sizes to indicate their reliability."""
    return default_rates(load_cleaned_loans(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by purpose, rate band and high-risk flag."""
    group_cols = [PURPOSE, "int_rate_category", "high_risk_borrower"]
    return default_rates(
        with_risk_features(load_cleaned_loans(spark, data_dir)), group_cols
    )


def default_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by issue month and purpose."""
    month = month_label(F.col("issued_on")).alias("issue_month")
    return default_rates(load_cleaned_loans(spark, data_dir), [month, PURPOSE])


def default_rate_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's default rate and exact median interest rate."""
    brokered_loans = load_cleaned_loans(spark, data_dir).filter(
        F.col("broker_id").isNotNull()
    )
    return default_rates_with_median(brokered_loans, ["broker_id"], RATE)


def default_rate_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by purpose over the union of the typed feed, CSV deliveries and manually entered loans."""
    sources = [
        load_table(spark, data_dir, "loans"),
        archived_loans(load_table(spark, data_dir, "loan_csv_lines")),
        cast_text_columns(
            load_table(spark, data_dir, "loan_intake"), LOAN_RECORD_SCHEMA, [RATE]
        ),
    ]
    return default_rates(clean_loans(union_tables(sources, LOAN_FIELDS)))
