"""Small helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: Sequence[int | float | str], element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call. ``F.lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that explodes each input row into one output row per record.

    Each record maps output column names to expressions or constants. All records must have the same keys.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
