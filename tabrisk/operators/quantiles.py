"""Exact and single-pass approximate quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead computes
cumulative counts over the sorted values and selects the two values around the target position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column, array_literal
from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A sketch of this size uses at most 240 kB. Its rank error is under 0.03% with 99% confidence.
_SKETCH_SIZE = 10_000
_TASKS_MERGED_AT_ONCE = 512

# A list of this many values uses about 0.5 MB. Beyond 128 lists, a task uses sort-based aggregation and can spill.
LARGE_GROUP_ROWS = 20_000
_SAMPLE_PER_LARGE_GROUP = 20
_MAX_LARGE_GROUPS = 10_000


def in_large_group(df: DataFrame, group_by: Sequence[str]) -> Column:
    """Return a predicate matching groups with more than about ``LARGE_GROUP_ROWS`` rows, estimated from a sample.

    Matches every row if there are too many large groups to list or ``group_by`` is empty.
    """
    if not group_by:
        return F.lit(True)
    group_hash = F.xxhash64(*group_by)
    sample_counts = (
        df.sample(_SAMPLE_PER_LARGE_GROUP / LARGE_GROUP_ROWS, DEFAULT_SEED)
        .groupBy(group_hash)
        .count()
    )
    large_groups = sample_counts.filter(F.col("count") > _SAMPLE_PER_LARGE_GROUP).take(
        _MAX_LARGE_GROUPS + 1
    )
    return (
        F.lit(True)
        if len(large_groups) > _MAX_LARGE_GROUPS
        else group_hash.isin([row[0] for row in large_groups])
    )


def small_group_median(value_column: str) -> Column:
    """Return an aggregate expression for the exact median of a group whose values fit in one list.

    Spark's ``median`` builds a hash map for each group in each task, which costs more when groups are small.
    """
    sorted_values = F.sort_array(F.collect_list(value_column))
    midpoint = (F.size(sorted_values) - 1) / 2
    low = F.get(sorted_values, F.floor(midpoint).cast("int"))
    high = F.get(sorted_values, F.ceil(midpoint).cast("int"))
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def quantile_from_counts(
    value_column: str, count_column: str, probability: float
) -> Column:
    """Return an aggregate expression for the linearly interpolated value at position ``probability * (n - 1)``.

    Expects distinct values with ``with_running_totals`` already applied to ``count_column``.
    """
    end = F.col(f"{count_column}_running")
    start = end - F.col(count_column)
    position = probability * (F.col(f"{count_column}_total") - 1)

    def value_at(index: Column) -> Column:
        return F.max(F.when((start <= index) & (index < end), F.col(value_column)))

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with any non-null values, with an exact quantile column per named probability."""
    counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .agg(F.count("*").alias("_rows"))
    )
    return (
        with_running_totals(counts, group_by, [value_column], ["_rows"])
        .groupBy(*group_by)
        .agg(
            *[
                quantile_from_counts(value_column, "_rows", probability).alias(name)
                for name, probability in probabilities.items()
            ]
        )
    )


def approximate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    values: Mapping[str, Column],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return one row per group, with a summary struct for each named double column in ``values``.

    Each struct holds the exact non-null ``value_count`` and, unless that is 0, the estimated ``quantiles``.
    Each task aggregates its rows into KLL sketches (Karnin, Lang and Liberty 2016), and only the sketches are
    shuffled. They are merged in two stages so that no task receives the sketches from every scan task. Up to
    10,000 values are retained without compaction. Beyond that, estimates vary between runs within the error bound.
    """
    batch_id = F.floor(F.spark_partition_id() / _TASKS_MERGED_AT_ONCE).alias("_batch")
    projected = df.select(
        *group_by, batch_id, *[value.alias(name) for name, value in values.items()]
    )
    sketch_aggs = [
        F.kll_sketch_agg_double(column(name), _SKETCH_SIZE).alias(name)
        for name in values
    ]
    merge_aggs = [
        F.kll_merge_agg_double(column(name), _SKETCH_SIZE).alias(name)
        for name in values
    ]
    merged = (
        projected.groupBy(*group_by, "_batch")
        .agg(*sketch_aggs)
        .groupBy(*group_by)
        .agg(*merge_aggs)
    )

    def summarize_sketch(sketch: Column) -> Column:
        count = F.kll_sketch_get_n_double(sketch)
        quantiles = F.kll_sketch_get_quantile_double(
            sketch, array_literal(probabilities, "double")
        )
        return F.struct(
            count.alias("value_count"), F.when(count > 0, quantiles).alias("quantiles")
        )

    return merged.withColumns({name: summarize_sketch(column(name)) for name in values})
