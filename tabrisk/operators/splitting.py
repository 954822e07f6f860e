"""Random train/test splits and folds that depend only on each row's unique key and the seed.

Each row's key is hashed to 64 bits. An exact split needs the hash cutoff that yields the target test set
size. The cutoff is found a few bits at a time, by counting rows per hash prefix and refining only the
range that contains it. The rows themselves are never sorted or shuffled: each is assigned to a split by
comparing its hash with a constant.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabrisk.functions.columns import column
from tabrisk.functions.draws import DEFAULT_SEED, random_long, random_fraction
from tabrisk.operators.bounded import collect_at_most

TRAIN, TEST = "train", "test"
MAX_STRATA = 64

# Number of low-order hash bits ignored by each successive counting pass.
_SHIFTS = (56, 44, 32, 20, 8, 0)

_RangeCounts = dict[object, list[tuple[int, int]]]


@dataclass
class _CutoffSearch:
    """Search state for the hash cutoff that selects an exact number of rows from a stratum."""

    stratum: object
    rows_wanted: int
    low: int = -(2**63)
    high: int = 2**63 - 1
    settled: bool = False

    def narrow(self, counts: Sequence[tuple[int, int]], shift: int) -> None:
        """Narrow ``low``..``high`` to the hash range in ``counts`` that contains the cutoff."""
        for prefix, row_count in counts:
            start = prefix << shift
            if start < self.low:
                continue
            if row_count >= self.rows_wanted:
                self.low, self.high = start, start + 2**shift - 1
                self.settled = row_count == self.rows_wanted
                return
            self.rows_wanted -= row_count

    def covers(self) -> Column:
        """Return a predicate matching this stratum's rows within the current search range."""
        return F.col("stratum").eqNullSafe(self.stratum) & F.col("draw").between(
            self.low, self.high
        )


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce ``exprs`` as a balanced tree. A chain of thousands would be too deep for the query planner."""
    mid = len(exprs) // 2
    return (
        combine(_tree_reduce(combine, exprs[:mid]), _tree_reduce(combine, exprs[mid:]))
        if mid
        else exprs[0]
    )


def _count_ranges(
    hashes: DataFrame, shift: int, limit: int, max_strata: int
) -> _RangeCounts:
    """Count rows per stratum and hash prefix, in ascending prefix order."""
    prefix_counts = hashes.groupBy("stratum", F.shiftright("draw", shift)).count()
    error_message = f"A split keeps the shares of at most {max_strata} classes; raise max_strata for more"
    counts = defaultdict(list)
    for stratum, prefix, row_count in collect_at_most(
        prefix_counts, limit, error_message
    ):
        counts[stratum].append((prefix, row_count))
    if len(counts) > max_strata:
        raise ValueError(error_message)
    return {stratum: sorted(ranges) for stratum, ranges in counts.items()}


def _find_cutoffs(
    hashes: DataFrame, get_cutoff_ranks: Callable[[int], Sequence[int]], max_strata: int
) -> list[_CutoffSearch]:
    """For each stratum of ``n`` rows, find the hash cutoff at each rank in ``get_cutoff_ranks(n)``."""
    counts = _count_ranges(
        hashes, _SHIFTS[0], max_strata * 2 ** (64 - _SHIFTS[0]), max_strata
    )
    cutoffs = [
        _CutoffSearch(stratum, target_rank)
        for stratum, ranges in counts.items()
        for target_rank in get_cutoff_ranks(sum(row_count for _, row_count in ranges))
    ]
    pending = cutoffs
    for shift, next_shift in zip(_SHIFTS, [*_SHIFTS[1:], None]):
        for cutoff in pending:
            cutoff.narrow(counts[cutoff.stratum], shift)
        pending = [cutoff for cutoff in pending if not cutoff.settled]
        if not pending or next_shift is None:
            break
        candidates = hashes.filter(
            _tree_reduce(operator.or_, [cutoff.covers() for cutoff in pending])
        )
        counts = _count_ranges(
            candidates, next_shift, len(pending) * 2 ** (shift - next_shift), max_strata
        )
    if pending:
        raise ValueError("An exact split needs a key that no two rows share")
    return cutoffs


def _stratum(df: DataFrame, stratify_by: str | None) -> Column:
    """Return the row's stratum as a bigint or string, both of which round-trip through Python unchanged."""
    if stratify_by is None:
        return F.lit(0)
    is_integral = isinstance(df.schema[stratify_by].dataType, IntegralType)
    return column(stratify_by).cast("bigint" if is_integral else "string")


def _split_index(
    df: DataFrame,
    key_hash: Column,
    stratify_by: str | None,
    get_cutoff_ranks: Callable[[int], Sequence[int]],
    max_strata: int,
) -> Column:
    """Return the row's split index: the number of cutoffs in its stratum that its hash exceeds."""
    stratum = _stratum(df, stratify_by)
    cutoffs = _find_cutoffs(
        df.select(stratum.alias("stratum"), key_hash.alias("draw")),
        get_cutoff_ranks,
        max_strata,
    )
    above_cutoff_flags = [
        (stratum.eqNullSafe(cutoff.stratum) & (key_hash > cutoff.high)).cast("int")
        for cutoff in cutoffs
    ]
    return _tree_reduce(operator.add, above_cutoff_flags or [F.lit(0)])


def _to_exact_fraction(test_fraction: float) -> Fraction:
    """Validate and convert to a ``Fraction`` to avoid floating-point error, so 0.07 of 100 rows is exactly 7."""
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1")
    return Fraction(str(test_fraction))


def with_exact_split(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float,
    seed: int = DEFAULT_SEED,
    stratify_by: str | None = None,
    max_strata: int = MAX_STRATA,
) -> DataFrame:
    """Add ``side``: "test" for a random ``ceil(test_fraction * n)`` rows and "train" for the rest.

    With ``stratify_by`` this applies within each class, so both splits preserve the class proportions. More
    than ``max_strata`` classes raise an error, because each one enlarges the query plan.
    """
    fraction = _to_exact_fraction(test_fraction)
    key_hash = random_long(key, seed, "split")
    split_index = _split_index(
        df, key_hash, stratify_by, lambda size: [math.ceil(fraction * size)], max_strata
    )
    return df.withColumn("side", F.when(split_index == 0, TEST).otherwise(TRAIN))


def with_stable_split(
    df: DataFrame, key: Sequence[str], test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side`` by hashing the key. The fraction is approximate, but assignments never depend on other rows."""
    is_test = random_fraction(key, seed, "stable split") < float(
        _to_exact_fraction(test_fraction)
    )
    return df.withColumn("side", F.when(is_test, TEST).otherwise(TRAIN))


def with_folds(
    df: DataFrame,
    key: Sequence[str],
    num_folds: int,
    seed: int = DEFAULT_SEED,
    stratify_by: str | None = None,
    max_strata: int = MAX_STRATA,
) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``. Within a class, fold sizes differ by at most one row."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def get_cutoff_ranks(size: int) -> list[int]:
        return [
            math.ceil(Fraction(fold * size, num_folds)) for fold in range(1, num_folds)
        ]

    key_hash = random_long(key, seed, "fold")
    return df.withColumn(
        "fold", _split_index(df, key_hash, stratify_by, get_cutoff_ranks, max_strata)
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(F.col("side") == split_name)
