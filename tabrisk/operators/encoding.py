"""Encodings for categorical columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import column, array_literal
from tabrisk.operators.bounded import collect_at_most
from tabrisk.operators.cleaning import filter_labelled
from tabrisk.operators.lookup import join_lookup
from tabrisk.operators.ordering import with_rank
from tabrisk.workspace import checkpoint_dataframe

MAX_DENSE_CATEGORIES = 10_000
OTHER = "other"
SMOOTHING = 20


def _distinct_values(df: DataFrame, category: str) -> DataFrame:
    return df.select(column(category)).filter(column(category).isNotNull()).distinct()


def list_categories(
    df: DataFrame, category: str, limit: int = MAX_DENSE_CATEGORIES
) -> list[str]:
    """Collect a column's distinct non-null values in ascending order, for use in one-hot encoding."""
    error_message = f"{category} has over {limit} values; raise the limit, or use CategoryNumbering or TargetEncoding"
    return sorted(
        row[0]
        for row in collect_at_most(_distinct_values(df, category), limit, error_message)
    )


def indicator_names(category: str, values: Sequence[str]) -> list[str]:
    """Return the one-hot column names for a categorical column."""
    return [f"{category}_{value}" for value in values]


def indicator_array(category_col: Column, values: Sequence[str]) -> Column:
    """One-hot encode ``category_col`` as an array of doubles. Null and unseen values give all zeros.

    The array is sliced from a constant template with a single 1 in the middle, so the query plan stays
    small regardless of cardinality. If there is no match, the slice starts just after the 1.
    """
    zeros = [0.0] * len(values)
    template = array_literal([*zeros, 1.0, *zeros], "double")
    no_match_start = len(values) + 2
    position = F.coalesce(
        F.array_position(array_literal(values, "string"), category_col).cast("int"),
        F.lit(0),
    )
    return F.slice(template, no_match_start - position, len(values))


def one_hot(df: DataFrame, category: str, values: Sequence[str]) -> DataFrame:
    """Replace a column with one 0/1 column per value, placed last. Null and unseen values give all zeros."""
    category_col = column(category)
    other_columns = [column(name) for name in df.columns if name != category]
    indicators = [
        category_col.eqNullSafe(value).cast("int").alias(name)
        for value, name in zip(values, indicator_names(category, values))
    ]
    return df.select(*other_columns, *indicators)


def with_sparse_indicators(
    df: DataFrame, index: Column, size: int, output: str
) -> DataFrame:
    """Add an MLlib sparse vector of length ``size`` with a 1 at ``index``. Index ``size`` gives all zeros."""
    if not size:
        empty_vector = array_to_vector(F.array().cast("array<double>"))
        return df.select(
            "*", empty_vector.alias(output, metadata={"ml_attr": {"num_attrs": 0}})
        )
    # The encoder drops the last category. Declaring the category count saves it a pass over the data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
    indexed_df = df.select("*", index.cast("double").alias("_slot", metadata=metadata))
    encoder = OneHotEncoder(inputCol="_slot", outputCol=output, dropLast=True)
    return encoder.fit(indexed_df).transform(indexed_df).drop("_slot")


def smoothed_rate(
    label_sum: Column, row_count: Column, prior: Column, smoothing: float
) -> Column:
    """Return a category's mean label, smoothed towards ``prior`` with a pseudo-count of ``smoothing``."""
    return (label_sum + smoothing * prior) / (row_count + smoothing)


def merge_rare_categories(
    df: DataFrame, category: str, min_share: float = 0.01, other: str = OTHER
) -> DataFrame:
    """Replace values found in less than ``min_share`` of the non-null rows with ``other``; add ``was_rare``."""
    value = column(category)
    counts = checkpoint_dataframe(
        df.filter(value.isNotNull()).groupBy(value).agg(F.count("*").alias("_rows"))
    )
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    frequent_df = counts.filter(
        F.col("_rows") >= math.ceil(Fraction(str(min_share)) * total)
    )
    is_rare = value.isNotNull() & F.col("_rows").isNull()
    merged_columns = {
        category: F.when(is_rare, other).otherwise(value),
        "was_rare": is_rare,
    }
    joined_df = join_lookup(df, frequent_df, category)
    return joined_df.withColumns(merged_columns).select(
        *map(column, df.columns), "was_rare"
    )


@dataclass(frozen=True)
class _StoredEncoding:
    """An encoding with one row per category, stored as Parquet because it can be arbitrarily large."""

    table: DataFrame

    @property
    def category(self) -> str:
        """The name of the encoded column."""
        return self.table.columns[0]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the encoding that ``learn`` wrote to ``path``."""
        return cls(spark.read.parquet(path))

    @classmethod
    def _store(cls, df: DataFrame, path: str) -> Self:
        df.write.parquet(path)
        return cls(df.sparkSession.read.schema(df.schema).parquet(path))


class CategoryNumbering(_StoredEncoding):
    """Sparse one-hot encoding with categories indexed from 0 in ascending order."""

    @classmethod
    def learn(cls, df: DataFrame, category: str, path: str) -> Self:
        """Index the column's distinct non-null values and write the mapping to ``path``, which must not exist."""
        ranked_df = with_rank(
            _distinct_values(df, category), [], [column(category)], "hot_index"
        )
        return cls._store(
            ranked_df.withColumn("hot_index", F.col("hot_index") - 1), path
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``vector_size`` and ``hot_index``, which is null for a null or unseen category."""
        sized_df = df.withColumn(
            "vector_size", F.lit(self.table.count()).cast("bigint")
        )
        return join_lookup(sized_df, self.table, self.category)

    def apply_as_vector(self, df: DataFrame, output: str) -> DataFrame:
        """Add the encoding as an MLlib sparse vector, which is all zeros for a null or unseen category."""
        size = self.table.count()
        indexed_df = join_lookup(df, self.table, self.category)
        encoded_df = with_sparse_indicators(
            indexed_df, F.coalesce("hot_index", F.lit(size)), size, output
        )
        return encoded_df.select(*map(column, df.columns), output)


class TargetEncoding(_StoredEncoding):
    """Encodes a category as its mean label, shrinking rare categories towards the global mean."""

    @classmethod
    def learn(cls, df: DataFrame, category: str, label: str, path: str) -> Self:
        """Count the rows labelled 0 or 1 per category and write the counts to ``path``, which must not exist."""
        grouped = filter_labelled(df, label).groupBy(column(category))
        return cls._store(
            grouped.agg(
                F.count("*").alias("train_rows"), F.sum(label).alias("label_sum")
            ),
            path,
        )

    def apply(self, df: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
        """Add ``train_rows`` and ``encoded``. A null or unseen category gets the global mean.

        ``smoothing`` is a pseudo-count: the weight, in rows, given to the global mean in each category.
        """
        global_mean = self.table.agg(
            F.try_divide(F.sum("label_sum"), F.sum("train_rows"))
        ).first()[0]
        prior = F.lit(global_mean).cast("double")
        smoothed = smoothed_rate(
            F.col("label_sum"), F.col("train_rows"), prior, smoothing
        )
        encoded_columns = {
            "train_rows": F.coalesce("train_rows", F.lit(0)),
            "encoded": F.coalesce(smoothed, prior),
        }
        return (
            join_lookup(df, self.table, self.category)
            .withColumns(encoded_columns)
            .drop("label_sum")
        )
