"""Tests for SMOTE oversampling: shuffle cost and edge-case input rows."""

import pytest
from pyspark.sql import functions as F

from tabrisk.operators.balancing import synthesize_minority
from tabrisk.schemas import LABEL
from tests.support import assert_rows, measure_shuffle_writes
from tests.test_balancing import make_labelled_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def synthesize(df):
    return synthesize_minority(df, "id", ["x"]).collect()


def test_neighbours_are_shuffled_once_as_one_record_per_row(spark, tmp_path):
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: synthesize(make_labelled_df(spark, 10_001, 10_000)), tmp_path
    )
    assert shuffle_records < 8 * 10_000


def test_single_dense_cluster_does_not_reshuffle_all_points(spark, tmp_path):
    skewed_df = make_labelled_df(spark, 10_001, 10_000).withColumn(
        "x", F.when(F.col("id") % 500 > 0, F.col("x")).otherwise(0)
    )
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: synthesize(skewed_df), tmp_path
    )
    assert shuffle_records < 6.5 * 10_000


def test_interpolation_gap_is_not_shuffled(spark, tmp_path):
    _, shuffle_bytes = measure_shuffle_writes(
        spark, lambda: synthesize(make_labelled_df(spark, 100_200, 200)), tmp_path
    )
    assert shuffle_bytes < 18 * 100_000


def test_duplicate_key_yields_one_row_per_neighbour_list(spark):
    minority_rows = [(1, 0.0, 1), (1, 100.0, 1), (2, 1.0, 1), (3, 101.0, 1)]
    df = make_labelled_df(spark, 204, 0).union(
        spark.createDataFrame(minority_rows, f"id bigint, x double, {LABEL} int")
    )
    segments = {}
    for row in (
        synthesize_minority(df, "id", ["x"], k=1).filter("base_id = 1").collect()
    ):
        base_x = (row.x - row.gap * {2: 1.0, 3: 101.0}[row.neighbour_id]) / (
            1 - row.gap
        )
        segments.setdefault(row.synthetic_no, []).append(
            (round(base_x), row.neighbour_id)
        )
    assert {tuple(sorted(pairs)) for pairs in segments.values()} == {
        ((0, 2), (0, 3)),
        ((100, 2), (100, 3)),
    }


def test_duplicate_rows_are_not_neighbours_of_each_other(spark):
    df = make_labelled_df(spark, 20, 1)
    assert synthesize(df.union(df)) == []


def test_ignores_unlabelled_rows_and_counts_majority_rows_with_null_keys(spark):
    df = make_labelled_df(spark, 60, 10)
    null_majority_df = df.withColumns(
        {name: F.when(F.col(LABEL) == 1, F.col(name)) for name in ("id", "x")}
    )
    unlabelled_df = spark.createDataFrame(
        [(None, None, None), (65, 8.0, 2)], f"id bigint, x double, {LABEL} int"
    )
    assert_rows(
        synthesize(null_majority_df.union(unlabelled_df)), synthesize(df), tolerance=0
    )
