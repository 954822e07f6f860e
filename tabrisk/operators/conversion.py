"""Type casting, conversion auditing and schema inference for string columns."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabrisk.functions.columns import explode_records, column
from tabrisk.functions.text import (
    DECIMAL_PATTERN,
    is_blank,
    is_percent,
    parse_as,
    parse_rate,
)
from tabrisk.schemas import BIGINT, DOUBLE, INT, TEXT

# Candidate types for inference, ordered from narrowest to widest.
_WIDENING_TYPES = {"int": INT, "bigint": BIGINT, "double": DOUBLE, "string": TEXT}


def _parse_field(field: StructField, rate_fields: Collection[str]) -> Column:
    text = column(field.name)
    return (
        parse_rate(text)
        if field.name in rate_fields
        else parse_as(text, field.dataType)
    )


def cast_text_columns(
    df: DataFrame, schema: StructType, rate_fields: Collection[str] = ()
) -> DataFrame:
    """Cast string columns to the types declared in ``schema``. Unparseable values become null.

    ``rate_fields`` may mix percentages and fractions, and are converted to fractions.
    """
    return df.withColumns(
        {f.name: _parse_field(f, rate_fields) for f in schema if f.dataType != TEXT}
    )


def audit_conversion(
    df: DataFrame, schema: StructType, rate_fields: Collection[str] = ()
) -> DataFrame:
    """Count the blank, plain, percent and failed values of each converted column in a single pass."""
    fields = [f for f in schema if f.dataType != TEXT]
    statuses = ("blank", "plain", "percent", "failed")

    def classify_conversion(field: StructField) -> Column:
        text = column(field.name)
        return (
            F.when(is_blank(text), "blank")
            .when(_parse_field(field, rate_fields).isNull(), "failed")
            .when(is_percent(text), "percent")
            .otherwise("plain")
        )

    def count_statuses(name: str) -> dict[str, object]:
        status_col = column(name)
        return {
            "column_name": name,
            **{
                f"{status}_rows": F.count_if(status_col == status)
                for status in statuses
            },
        }

    status_df = df.select(*[classify_conversion(f).alias(f.name) for f in fields])
    return status_df.select(explode_records(count_statuses(f.name) for f in fields))


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits all values of each string column.

    Every row is scanned, so a single nonconforming value widens its column. All-null columns are strings.
    """
    type_names = F.lit(list(_WIDENING_TYPES))

    def profile_column(position: int, name: str) -> dict[str, object]:
        value = column(name)
        type_index = (
            F.when(parse_as(value, INT).isNotNull(), 0)
            .when(parse_as(value, BIGINT).isNotNull(), 1)
            .when(value.rlike(DECIMAL_PATTERN), 2)
            .when(value.isNotNull(), 3)
        )
        return {
            "column_no": position,
            "column_name": name,
            "inferred_type": F.coalesce(
                F.get(type_names, F.max(type_index)), F.lit("string")
            ),
            "non_null": F.count(value),
        }

    return df.select(
        explode_records(
            profile_column(position, name)
            for position, name in enumerate(df.columns, 1)
        )
    )


def infer_schema(df: DataFrame) -> StructType:
    """Build a schema from the output of ``infer_column_types``."""
    columns = sorted(infer_column_types(df).collect())
    return StructType(
        [StructField(c.column_name, _WIDENING_TYPES[c.inferred_type]) for c in columns]
    )
