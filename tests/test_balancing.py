"""Test class balancing with random oversampling and SMOTE."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabrisk.operators.balancing import (
    oversample,
    synthesize_minority,
    with_class_weights,
)
from tabrisk.queries.sampling import balance_oversample, minority_neighbours, smote_rows
from tabrisk.schemas import LABEL, MEASURES
from tabrisk.sources.tables import load_table, table_path
from tests.support import assert_rows


def make_labelled_df(spark, n_repaid, n_defaulted):
    label = (F.col("id") >= n_repaid).cast("int").alias(LABEL)
    return spark.range(n_repaid + n_defaulted).select(
        "id", F.sqrt("id").alias("x"), label
    )


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_oversample_preserves_majority_and_resamples_minority_to_match(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    balanced_df = balance_oversample(spark, data_dir)
    source_df = load_table(spark, data_dir, "staged_loans").drop("broker_id")
    sampled_df = balanced_df.drop("row_index")
    assert_rows(sampled_df.where(f"{LABEL} = 0"), source_df.where(f"{LABEL} = 0"))
    assert sampled_df.subtract(source_df).isEmpty()

    rows = balanced_df.toPandas()
    half = len(rows) // 2
    assert rows[LABEL].value_counts().to_dict() == {0: half, 1: half}
    assert sorted(rows["row_index"]) == list(range(2 * half))
    assert rows.loc[rows["row_index"] < half, LABEL].mean() == pytest.approx(
        0.5, abs=2 / math.sqrt(half)
    )


def test_oversample_draws_independently_with_replacement(spark):
    balanced_df = oversample(make_labelled_df(spark, 8_000, 1_000), "id")
    copy_counts = balanced_df.where(f"{LABEL} = 1").toPandas()["id"].value_counts()
    assert copy_counts.var() == pytest.approx(8, rel=0.2)


def test_oversample_downsamples_positive_class_when_larger(spark):
    assert_rows(
        oversample(make_labelled_df(spark, 3, 50), "id").groupBy(LABEL).count(),
        [(0, 3), (1, 3)],
    )


@pytest.mark.parametrize("sizes", [(5, 0), (0, 5)])
def test_oversample_requires_both_classes(spark, sizes):
    with pytest.raises(ValueError, match="Both classes"):
        oversample(make_labelled_df(spark, *sizes), "id")


def test_single_class_has_weight_one(spark):
    assert_rows(
        with_class_weights(make_labelled_df(spark, 0, 2)).select(
            "class_size", "weight"
        ),
        [(2, 1.0)] * 2,
    )


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_smote_interpolates_between_minority_row_and_neighbour(
    spark, request, many_partitions, folder
):
    data_dir = request.getfixturevalue(folder)
    loans = pd.read_parquet(table_path(data_dir, "staged_loans")).set_index("row_id")
    measures = loans[list(MEASURES)]
    class_counts = loans.loc[np.isfinite(measures).all(axis=1), LABEL].value_counts()
    rows = smote_rows(spark, data_dir).toPandas()
    assert sorted(rows["synthetic_no"]) == list(
        range(class_counts[0] - class_counts[1])
    )
    assert (rows[LABEL] == 1).all() and rows["gap"].between(
        0, 1, inclusive="left"
    ).all()

    base_values, neighbour_values = (
        measures.loc[rows[id_col]].to_numpy() for id_col in ("base_id", "neighbour_id")
    )
    assert np.allclose(
        rows[list(MEASURES)],
        base_values + rows[["gap"]].to_numpy() * (neighbour_values - base_values),
        rtol=1e-12,
    )
    neighbours = (
        minority_neighbours(spark, data_dir)
        .withColumnRenamed("row_id", "base_id")
        .toPandas()
    )
    assert len(rows.merge(neighbours, on=["base_id", "neighbour_id"])) == len(rows)


def test_smote_samples_base_rows_neighbours_and_gaps_uniformly(spark):
    rows = synthesize_minority(
        make_labelled_df(spark, 12_004, 4), "id", ["x"]
    ).toPandas()
    gaps_by_pair = rows.groupby(["base_id", "neighbour_id"])["gap"]
    assert gaps_by_pair.size().tolist() == pytest.approx([1_000] * 12, rel=0.12)
    assert gaps_by_pair.mean().tolist() == pytest.approx([0.5] * 12, abs=0.04)


@pytest.mark.parametrize("sizes", [(5, 5), (3, 5), (5, 1), (5, 0), (0, 0)])
def test_smote_returns_no_rows_without_minority_deficit_or_neighbours(spark, sizes):
    assert synthesize_minority(make_labelled_df(spark, *sizes), "id", ["x"]).isEmpty()


@pytest.mark.parametrize(
    "balance",
    [
        lambda df, seed: oversample(df, "id", seed=seed),
        lambda df, seed: synthesize_minority(df, "id", ["x"], seed=seed),
    ],
    ids=["oversample", "synthesize"],
)
def test_balancing_depends_on_seed_but_not_partitioning_or_row_order(spark, balance):
    df = make_labelled_df(spark, 200, 30)
    baseline_rows = balance(df, 42).collect()
    assert_rows(
        balance(df.repartition(3).sortWithinPartitions(F.desc("id")), 42),
        baseline_rows,
        tolerance=0,
    )
    assert set(balance(df, 43).collect()) != set(baseline_rows)
