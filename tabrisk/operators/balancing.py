"""Class imbalance handling: class weights, random oversampling and SMOTE.

Labels are 0 and 1, and 1 is assumed to be the minority class. Rows with any other label are dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.functions.draws import DEFAULT_SEED, random_int, random_fraction
from tabrisk.operators.cleaning import filter_labelled
from tabrisk.operators.neighbours import nearest_neighbours
from tabrisk.operators.ordering import with_random_index
from tabrisk.schemas import LABEL
from tabrisk.workspace import checkpoint_dataframe

_DRAWS_PER_TASK = 2_000_000


def class_sizes(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    counts = df.agg(
        F.count_if(column(label) == 0), F.count_if(column(label) == 1)
    ).first()
    return dict(enumerate(counts))


def require_both_classes(class_counts: Mapping[int, int]) -> Mapping[int, int]:
    """Return ``class_counts`` unchanged, or raise ``ValueError`` if a class has no rows."""
    missing_labels = [str(label) for label, count in class_counts.items() if count == 0]
    if missing_labels:
        raise ValueError(
            f"Both classes are needed, but no row has label {' or '.join(missing_labels)}"
        )
    return class_counts


def split_classes(df: DataFrame, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into its label-0 rows and its label-1 rows."""
    return df.filter(column(label) == 0), df.filter(column(label) == 1)


def balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return the row weight per class that gives every non-empty class the same total weight."""
    non_empty = {label: count for label, count in class_counts.items() if count}
    return {
        label: sum(non_empty.values()) / (len(non_empty) * count)
        for label, count in non_empty.items()
    }


def lookup_by_class(values: Mapping[int, float], label: str = LABEL) -> Column:
    """Map a row's 0/1 label to the corresponding entry of ``values``."""
    return F.when(column(label) == 1, F.lit(values.get(1))).otherwise(
        F.lit(values.get(0))
    )


def with_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the labelled rows with ``class_size`` and a balanced ``weight``, without shuffling them."""
    class_counts = class_sizes(df, label)
    return filter_labelled(df, label).withColumns(
        {
            "class_size": lookup_by_class(class_counts, label).cast("bigint"),
            "weight": lookup_by_class(balanced_weights(class_counts), label).cast(
                "double"
            ),
        }
    )


def _sample_with_replacement(
    df: DataFrame, key: str, row_count: int, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows from ``df`` uniformly with replacement, numbering them in ``draw_no``.

    Each draw picks a row index independently. The indices are uniformly distributed, so the join has no
    hot key unless ``df`` is small enough for Spark to broadcast.
    """
    spark = df.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, n // _DRAWS_PER_TASK)
    row_index = random_int(max(row_count, 1), ["id"], seed, "pick")
    draws = spark.range(n, numPartitions=num_partitions).select(
        F.col("id").alias("draw_no"), row_index.alias("_pick")
    )
    indexed_df = checkpoint_dataframe(with_random_index(df, [key], seed, "_pick"))
    return draws.join(indexed_df, "_pick").drop("_pick")


def oversample(
    df: DataFrame, key: str, label: str = LABEL, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return every label-0 row plus an equal number of label-1 rows sampled with replacement.

    ``row_index`` numbers the result from 0 in random order, which also distinguishes copies of a row.
    """
    class_counts = require_both_classes(class_sizes(df, label))
    majority_df, minority_df = split_classes(df, label)
    sampled_df = _sample_with_replacement(
        minority_df, key, class_counts[1], class_counts[0], seed
    )
    combined_df = majority_df.withColumn("draw_no", F.lit(-1)).unionByName(sampled_df)
    return with_random_index(combined_df, [key, "draw_no"], seed).drop("draw_no")


def synthesize_minority(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str = LABEL,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the synthetic label-1 rows needed to balance the classes (SMOTE, Chawla et al. 2002).

    Each row is interpolated at a random fraction ``gap`` from a random label-1 row, ``base_id``, towards
    a random one of its ``k`` nearest label-1 neighbours, ``neighbour_id``. The ``features`` must be finite.
    Other columns cannot be interpolated and are copied from the base row. The result is empty if there
    are fewer than two label-1 rows.
    """
    counts = class_sizes(df, label)
    num_samples = max(counts[0] - counts[1], 0) if counts[1] > 1 else 0
    num_neighbours = max(min(k, counts[1] - 1), 1)
    minority_df = checkpoint_dataframe(split_classes(df, label)[1])

    knn_df = nearest_neighbours(
        minority_df, key, features, k, with_points=True, as_lists=True
    )
    draws = _sample_with_replacement(
        minority_df, key, counts[1], num_samples, seed
    ).join(knn_df.toDF(key, "_neighbours"), key)
    # Derive the neighbour and gap from draw_no after the join to avoid carrying them through it.
    neighbour_index = random_int(num_neighbours, ["draw_no"], seed, "neighbour").cast(
        "int"
    )
    pairs_df = draws.filter(neighbour_index < F.size("_neighbours")).withColumns(
        {
            "_neighbour": F.get("_neighbours", neighbour_index),
            "gap": random_fraction(["draw_no"], seed, "gap"),
        }
    )
    interpolated = {
        name: column(name) + F.col("gap") * (F.col("_neighbour")[name] - column(name))
        for name in features
    }
    return pairs_df.withColumns(interpolated).select(
        F.col("draw_no").alias("synthetic_no"),
        column(key).alias("base_id"),
        "_neighbour.neighbour_id",
        "gap",
        *[column(name) for name in df.columns if name != key],
    )
