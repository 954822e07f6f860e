"""Numeric expressions for missing values, ratios and bucketing that avoid arithmetic errors."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tabrisk.functions.columns import column


def is_missing(field: StructField) -> Column:
    """Check whether the field is null or NaN. The string "NaN" is not treated as missing."""
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN is false because Spark orders it above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    return F.when(is_finite(value), value.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integer columns and round half up, returning null if the denominator is 0.

    Uses decimal arithmetic so that floating-point error does not affect how ties are rounded.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(ratio, decimals).cast("double")


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence[str], null_label: str | None
) -> Column:
    """Map ``value`` to a label using ``edges`` as exclusive upper bounds. Larger values and NaN get the last label."""
    if len(labels) != len(edges) + 1 or any(
        low >= high for low, high in pairwise(edges)
    ):
        raise ValueError("Bands need ascending edges and one label more than edges")
    result = F.when(value.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        result = result.when(value < edge, label)
    return result.otherwise(labels[-1])
