"""String normalisation and strict numeric parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
)

# Normalised sentinel values that source feeds use for a missing category.
PLACEHOLDERS = ("", "null")

# Valid numbers use ASCII digits with an optional sign and surrounding spaces. Spark's casts alone would also
# accept "NaN", "1d" and hexadecimal strings, and are slow on invalid input.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def normalize_text(text: Column) -> Column:
    """Lowercase ``text`` and trim spaces. Tabs and non-breaking spaces are preserved."""
    return F.trim(F.lower(text))


def is_populated(text: Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """Check that ``text`` is neither null nor a placeholder."""
    return text.isNotNull() & ~text.isin(*placeholders)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or all spaces."""
    return text.isNull() | (F.trim(text) == "")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def is_percent(text: Column) -> Column:
    """Check whether ``text`` contains a percent sign."""
    return text.contains("%")


def parse_rate(text: Column) -> Column:
    """Parse a rate as a fraction: "11.5%" and "0.115" both return 0.115.

    The unit is detected per value because a column often mixes both formats.
    """
    number = parse_as(F.replace(text, F.lit("%")), DoubleType())
    return number / F.when(is_percent(text), 100.0).otherwise(1.0)
