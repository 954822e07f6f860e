"""Deduplication, filtering of empty and incomplete rows, and missing value imputation."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.functions.numeric import is_finite, is_missing
from tabrisk.functions.text import PLACEHOLDERS, is_populated, normalize_text
from tabrisk.schemas import LABEL, PURPOSE


def is_empty_row(columns: Sequence[str]) -> Column:
    """Return a condition that is true where all of ``columns`` are null."""
    return reduce(operator.and_, [column(name).isNull() for name in columns])


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where all of ``columns`` are null. Checks every column by default."""
    return df.filter(~is_empty_row(columns or df.columns))


def drop_incomplete(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is null or NaN."""
    return df.filter(
        ~reduce(
            operator.or_, [is_missing(df.schema[name]) for name in required_columns]
        )
    )


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all of ``columns`` are finite."""
    return df.filter(
        reduce(operator.and_, [is_finite(column(name)) for name in columns])
    )


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.filter(column(label).isin(0, 1))


def normalize_category(df: DataFrame, category: str = PURPOSE) -> DataFrame:
    """Lowercase and trim a string column."""
    return df.withColumn(category, normalize_text(column(category)))


def filter_valid_category(
    df: DataFrame, category: str = PURPOSE, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Normalise a string column, then drop rows where it is null or a placeholder."""
    return normalize_category(df, category).filter(
        is_populated(column(category), placeholders)
    )


def clean_loans_basic(loans: DataFrame) -> DataFrame:
    """Drop exact duplicates and rows whose purpose is null or the literal string "null"."""
    return loans.filter(is_populated(F.col(PURPOSE), ["null"])).distinct()


def clean_loans(loans: DataFrame, merge_spellings: bool = False) -> DataFrame:
    """Deduplicate loans, normalise purposes and drop rows with a null or placeholder purpose.

    This also drops all-null rows. Deduplication runs before normalisation, so rows whose purposes differ
    only in case or surrounding spaces are both kept, unless ``merge_spellings`` is set.

    Requires one shuffle. The purpose filter and a map-side deduplication run before it, which prevents
    heavily duplicated rows from causing skew.
    """
    if merge_spellings:
        return filter_valid_category(loans).distinct()
    return filter_valid_category(loans.distinct())


def recency_order(columns: Sequence[str], key: str, version: str) -> list[Column]:
    """Return the sort columns for rows sharing a ``key``: ``version``, then the rest as tie-breakers."""
    return [
        column(version),
        *[column(name) for name in columns if name not in (key, version)],
    ]


def deduplicate_latest(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep the row with the highest ``version`` for each non-null key.

    Ties are broken by the remaining columns, descending, so the result does not depend on row order.
    Spark also applies the row number limit before the shuffle, so each task shuffles only one row per
    key, however many rows the key has.
    """
    sort_order = [
        col.desc_nulls_last() for col in recency_order(df.columns, key, version)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(column(key)).orderBy(*sort_order)
    )
    ranked_df = df.filter(column(key).isNotNull()).withColumn("_place", row_number)
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


def fill_missing(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN with per-column defaults, and count the replacements in ``filled_count``."""
    fields = [df.schema[name] for name in defaults]
    missing_flags = {f.name: is_missing(f) for f in fields}
    filled_columns = {
        f.name: F.when(
            missing_flags[f.name], F.lit(defaults[f.name]).cast(f.dataType)
        ).otherwise(column(f.name))
        for f in fields
    }
    filled_count = reduce(
        operator.add, [flag.cast("int") for flag in missing_flags.values()]
    )
    return df.withColumns({**filled_columns, "filled_count": filled_count})


def union_tables(dfs: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from each DataFrame and union the results, keeping duplicates."""
    return reduce(
        DataFrame.unionByName, [df.select(*map(column, columns)) for df in dfs]
    )
