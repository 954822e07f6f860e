"""Distributed running totals, ranks and random orderings.

A plain window sends each group to one task, which fails on heavily skewed groups. This module
range-partitions the sort order into evenly sized slices. Each slice is processed independently, and a
small table of per-slice totals supplies its starting offset.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabrisk.functions.columns import column, array_literal
from tabrisk.functions.draws import DEFAULT_SEED, random_long, random_fraction
from tabrisk.session import shuffle_partitions
from tabrisk.workspace import checkpoint_dataframe

_SAMPLE_PER_SLICE = 64
_RANDOM_SLICES_PER_PARTITION = 16
_MAX_RANDOM_SLICE_BITS = 16
_DUPLICATE_BATCH_SIZE = 10_000


def first_rows(df: DataFrame, key: Sequence[str], count: int = 5) -> DataFrame:
    """Return the ``count`` rows with the smallest keys as a deterministic preview."""
    return df.orderBy(*key).limit(count)


def _sample_slice_boundaries(
    keyed: DataFrame, row_count: int, num_slices: int
) -> tuple[Column, set[int]]:
    """Estimate the start key of every slice after the first from a bounded sample.

    Returns the boundary keys as a constant, sorted array, and the hashes of their groups.
    """
    sample_fraction = _SAMPLE_PER_SLICE * num_slices / max(row_count, 1)
    sampled = keyed.filter(
        random_fraction(["_key"], DEFAULT_SEED, "slices") < sample_fraction
    )
    # The limit is twice the expected size. It lets Spark sort the sample without a shuffle.
    sorted_sample = sampled.orderBy("_key").limit(2 * _SAMPLE_PER_SLICE * num_slices)
    sample = sorted_sample.select(
        F.to_json("_key").alias("key"), F.xxhash64("_group").alias("group")
    ).collect()
    boundaries = [
        sample[len(sample) * i // num_slices] for i in range(1, num_slices) if sample
    ]
    boundary_json = F.lit(f"[{','.join(boundary.key for boundary in boundaries)}]")
    boundary_array = F.sort_array(
        F.from_json(boundary_json, ArrayType(keyed.schema["_key"].dataType))
    )
    return boundary_array, {boundary.group for boundary in boundaries}


def _with_slices(keyed: DataFrame, boundaries: Column, num_slices: int) -> DataFrame:
    """Add ``_slice``, the number of ``boundaries`` at or below the row's key, using binary search."""
    sliced = keyed.withColumn("_slice", F.lit(0))
    slice_id = F.col("_slice")
    for step in (2**power for power in reversed(range((num_slices - 1).bit_length()))):
        boundary_reached = F.get(boundaries, slice_id + step - 1) <= F.col("_key")
        sliced = sliced.withColumn(
            "_slice", F.when(boundary_reached, slice_id + step).otherwise(slice_id)
        )
    return sliced


def _compute_slice_offsets(
    sliced: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Compute the sum over preceding slices and the group total for each group and slice."""
    subtotals = sliced.groupBy("_group", "_slice").agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        "_group",
        "_slice",
        *[
            F.sum(name).over(preceding_window).alias(f"{name}_running")
            for name in value_columns
        ],
        *[
            F.sum(name).over(full_window).alias(f"{name}_total")
            for name in value_columns
        ],
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_running``, the inclusive cumulative sum, and ``<column>_total`` per group.

    ``order_by`` sorts ascending (negate a number to reverse it) and must not have ties within a group. The
    input is computed once and shuffled once, because a row's slice is derived from its key and constant boundaries.
    """
    num_slices = shuffle_partitions(df.sparkSession)
    observation = Observation()
    checkpointed = checkpoint_dataframe(
        df.observe(observation, F.count("*").alias("rows"))
    )
    # A struct gives a single null-safe join key that exists even when ``group_by`` is empty.
    keyed = checkpointed.withColumn(
        "_group", F.struct(F.lit(True), *group_by)
    ).withColumn("_key", F.struct("_group", *order_by))
    boundaries, boundary_group_hashes = _sample_slice_boundaries(
        keyed, observation.get["rows"], num_slices
    )
    sliced = _with_slices(keyed, boundaries, num_slices).drop("_key")
    # Only groups containing a boundary can span slices, so the broadcast table has at most two rows per slice.
    offsets = F.broadcast(
        _compute_slice_offsets(
            sliced.filter(F.xxhash64("_group").isin(boundary_group_hashes)),
            value_columns,
        )
    )

    slice_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in value_columns:
        sums[f"{name}_running"] = F.coalesce(f"{name}_running", F.lit(0)) + F.sum(
            name
        ).over(running_window)
        sums[f"{name}_total"] = F.coalesce(
            f"{name}_total", F.sum(name).over(full_window)
        )
    join_keys = ["_group", "_slice"]
    return (
        sliced.repartitionById(num_slices, "_slice")
        .join(offsets, join_keys, "left")
        .withColumns(sums)
        .drop(*join_keys)
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based rank within each group. ``order_by`` must not have ties."""
    ranked = with_running_totals(
        df.withColumn("_row", F.lit(1)), group_by, order_by, ["_row"]
    )
    return ranked.withColumnRenamed("_row_running", name).drop("_row", "_row_total")


def with_random_index(
    df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED, name: str = "row_index"
) -> DataFrame:
    """Add a 0-based index in a random order that depends only on the unique ``key`` and the seed.

    Rows are ordered by a hash whose leading bits define evenly sized slices. Computing the slice sizes
    reads only the key, after which the rows are shuffled once.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    slice_bits = min(
        (num_partitions * _RANDOM_SLICES_PER_PARTITION).bit_length(),
        _MAX_RANDOM_SLICE_BITS,
    )
    key_hash = random_long(key, seed, name)
    slice_id = (F.shiftright(key_hash, 64 - slice_bits) + 2 ** (slice_bits - 1)).cast(
        "int"
    )
    sliced = df.withColumns({"_draw": key_hash, "_slice": slice_id})

    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = list(
        accumulate((slice_sizes.get(i, 0) for i in range(2**slice_bits)), initial=0)
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy("_slice").orderBy("_draw", *map(column, key))
        )
        - 1
    )
    global_index = F.get(array_literal(offsets, "bigint"), "_slice") + local_index
    return sliced.withColumn(name, global_index).drop("_draw", "_slice")


def with_content_index(df: DataFrame, name: str) -> DataFrame:
    """Add a 0-based index to rows without a key, in an order that depends only on their contents.

    Duplicate rows are aggregated into counts before the shuffle and expanded again after it. Heavily
    duplicated rows are expanded in batches across many tasks.
    """
    row_counts = checkpoint_dataframe(
        df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("_copies"))
    )
    batch_offsets = F.sequence(
        F.lit(_DUPLICATE_BATCH_SIZE), F.col("_copies") - 1, F.lit(_DUPLICATE_BATCH_SIZE)
    )
    extra_batches = row_counts.filter(
        F.col("_copies") > _DUPLICATE_BATCH_SIZE
    ).withColumn("_start", F.explode(batch_offsets))
    repartitioned = extra_batches.repartition(
        shuffle_partitions(df.sparkSession), *map(column, extra_batches.columns)
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + _DUPLICATE_BATCH_SIZE, F.col("_copies")) - 1
    )
    expanded = (
        row_counts.withColumn("_start", F.lit(0))
        .union(repartitioned)
        .withColumn("_copy", F.explode(copy_indices))
    )
    return with_random_index(
        expanded.drop("_copies", "_start"), [*df.columns, "_copy"], name=name
    ).drop("_copy")
