"""Deterministic pseudorandom numbers based on a hash of the row key, independent of partitioning.

Unlike ``F.rand(seed)``, these values do not change with the file layout or when a lost task is recomputed.
``salt`` identifies the use case; different salts produce independent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabrisk.functions.columns import column

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def random_long(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform signed 64-bit integer. Distinct values of a single integer key never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *map(column, key_columns))


def random_fraction(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    return F.shiftrightunsigned(
        random_long(key_columns, seed, salt), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)


def random_int(
    upper_bound: int, key_columns: Sequence[str], seed: int, salt: str
) -> Column:
    """Return a uniform integer in ``[0, upper_bound)``."""
    return F.pmod(random_long(key_columns, seed, salt), F.lit(upper_bound))
