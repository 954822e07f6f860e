"""Encoders for categorical columns of any cardinality, persisted with the model."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.folders import join_path
from tabrisk.functions.columns import column
from tabrisk.functions.text import normalize_text
from tabrisk.operators.cleaning import filter_labelled
from tabrisk.operators.encoding import (
    OTHER,
    SMOOTHING,
    smoothed_rate,
    with_sparse_indicators,
)
from tabrisk.operators.lookup import join_lookup
from tabrisk.operators.ordering import with_rank
from tabrisk.schemas import LABEL
from tabrisk.workspace import checkpoint_dataframe

RATE, INDICATORS = "rate", "indicators"


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical column and its encoding: smoothed target encoding (``rate``) or sparse one-hot (``indicators``).

    Values are lowercased and trimmed. Those below ``min_share`` of the non-null training values are grouped
    as "other", as are unseen values when ``min_share`` is set. ``smoothing`` is the weight of the prior: the
    number of pseudo-observations at the overall default rate added to each value.
    """

    column: str
    encoding: str
    min_share: float = 0.0
    smoothing: float = SMOOTHING

    def __post_init__(self) -> None:
        if self.encoding not in (RATE, INDICATORS):
            raise ValueError(
                f"A category is encoded as {RATE} or {INDICATORS}, not as {self.encoding!r}"
            )


def _normalize_category(column_name: str) -> Column:
    return normalize_text(column(column_name).cast("string")).alias("_value")


def _count_by_category(
    loans: DataFrame, feature: CategoricalFeature
) -> tuple[DataFrame, float]:
    """Return loan and default counts per non-null value, with rare values grouped, and the overall default rate."""
    sum_exprs = F.sum("rows").alias("rows"), F.sum("defaults").alias("defaults")
    values = (
        filter_labelled(loans)
        .select(_normalize_category(feature.column), F.lit(1), LABEL)
        .toDF("_value", "rows", "defaults")
    )
    counts = checkpoint_dataframe(values.groupBy("_value").agg(*sum_exprs))
    is_not_null = F.col("_value").isNotNull()
    row_count, default_count, non_null_count = counts.agg(
        *sum_exprs, F.sum(F.when(is_not_null, F.col("rows")))
    ).first()
    category_counts = counts.filter(is_not_null)
    if feature.min_share:
        is_rare = F.col("rows") < math.ceil(
            Fraction(str(feature.min_share)) * (non_null_count or 0)
        )
        category_counts = category_counts.groupBy(
            F.when(is_rare, OTHER).otherwise(F.col("_value")).alias("_value")
        ).agg(*sum_exprs)
    return category_counts, default_count / row_count if row_count else 0.0


class _CategoryEncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(join_path(path, "codes"))


class _CategoryEncoderReader(DefaultParamsReader):
    def load(self, path: str) -> "CategoryEncoder":
        encoder = super().load(path)
        encoder.codes = self.sparkSession.read.parquet(join_path(path, "codes"))
        return encoder


class CategoryEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted pipeline stage for a ``CategoricalFeature``. Its ``codes`` are held and saved as a lookup table.

    For ``broker_id`` it adds ``broker_group``, the normalized and grouped value, and ``broker_rate`` or
    ``broker_indicators``. A value without a code gets the overall rate, or sets no indicator.
    """

    source = Param(
        Params._dummy(), "source", "the category column", TypeConverters.toString
    )
    encoding = Param(
        Params._dummy(), "encoding", "rate or indicators", TypeConverters.toString
    )
    merges_rare = Param(
        Params._dummy(),
        "merges_rare",
        "whether rare values are merged",
        TypeConverters.toBoolean,
    )
    no_code = Param(
        Params._dummy(),
        "no_code",
        "the overall rate, or the number of slots",
        TypeConverters.toFloat,
    )
    other_code = Param(
        Params._dummy(), "other_code", "the code of rare values", TypeConverters.toFloat
    )
    codes: DataFrame

    @classmethod
    def learn(cls, loans: DataFrame, feature: CategoricalFeature) -> Self:
        """Fit an encoder on the labelled ``loans``, computing a code for each value."""
        category_counts, overall_rate = _count_by_category(loans, feature)
        if feature.encoding == RATE:
            code = smoothed_rate(
                F.col("defaults"), F.col("rows"), F.lit(overall_rate), feature.smoothing
            )
        else:
            category_counts = with_rank(category_counts, [], ["_value"], "rank")
            code = F.col("rank") - 1.0
        codes = checkpoint_dataframe(
            category_counts.select("_value", code.alias("_code"))
        )
        cardinality, other_code = codes.agg(
            F.count("*"), F.max(F.when(F.col("_value") == OTHER, F.col("_code")))
        ).first()
        fallback_code = overall_rate if feature.encoding == RATE else cardinality
        encoder = cls()._set(
            source=feature.column,
            encoding=feature.encoding,
            merges_rare=feature.min_share > 0,
            no_code=fallback_code,
            other_code=fallback_code if other_code is None else other_code,
        )
        encoder.codes = codes
        return encoder

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the lookup table."""
        return _CategoryEncoderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads an encoder saved by ``write``."""
        return _CategoryEncoderReader(cls)

    def input_names(self) -> list[str]:
        """Return the input column name as a single-element list."""
        return [self.getOrDefault(self.source)]

    def output_name(self, suffix: str | None = None) -> str:
        """Return the output column name ending in ``suffix``, which defaults to the encoding name."""
        return f"{self.getOrDefault(self.source).removesuffix('_id')}_{suffix or self.getOrDefault(self.encoding)}"

    def width(self) -> int:
        """Return the number of output features."""
        return (
            1
            if self.getOrDefault(self.encoding) == RATE
            else int(self.getOrDefault(self.no_code))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = F.col("_value")
        fallback_code = self.getOrDefault(self.no_code)
        joined_df = join_lookup(
            dataset.select("*", _normalize_category(*self.input_names())),
            self.codes,
            "_value",
        )
        is_rare = (
            F.lit(self.getOrDefault(self.merges_rare))
            & value.isNotNull()
            & F.col("_code").isNull()
        )
        code = F.coalesce(
            "_code",
            F.when(is_rare, self.getOrDefault(self.other_code)),
            F.lit(fallback_code),
        )
        grouped_df = joined_df.withColumn(
            self.output_name("group"), F.when(is_rare, OTHER).otherwise(value)
        )
        if self.getOrDefault(self.encoding) == RATE:
            return grouped_df.withColumn(self.output_name(), code).drop(
                "_value", "_code"
            )
        return with_sparse_indicators(
            grouped_df, code, int(fallback_code), self.output_name()
        ).drop("_value", "_code")
