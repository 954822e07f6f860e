"""Tests for train/test splits and folds: exact sizes, unbiased assignment, and independence from partitioning."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabrisk.functions.draws import random_long
from tabrisk.operators.splitting import (
    MAX_STRATA,
    with_exact_split,
    with_folds,
    with_stable_split,
)
from tabrisk.queries.sampling import (
    split_exact,
    split_stable_approx,
    split_stratified,
    stratified_folds,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    "size, share, expected",
    [(0, 0.4, 0), (1, 0.4, 1), (5, 0.4, 2), (100, 0.07, 7), (3_000_001, 0.2, 600_001)],
)
def test_exact_split_has_expected_test_size(spark, size, share, expected):
    assert (
        with_exact_split(spark.range(size), ["id"], share)
        .where("side = 'test'")
        .count()
        == expected
    )


def test_stratified_split_matches_per_class_window_ranking(spark):
    df = spark.range(20_000).withColumn(
        "kind", F.when(F.col("id") > 6, F.least(F.col("id"), F.lit(8)))
    )
    class_window = Window.partitionBy("kind")
    rank = F.row_number().over(class_window.orderBy(random_long(["id"], 42, "split")))
    expected = F.when(
        5 * (rank - 1) < 2 * F.count("*").over(class_window), "test"
    ).otherwise("train")
    assert_rows(
        with_exact_split(df, ["id"], 0.4, stratify_by="kind"), df.select("*", expected)
    )


@pytest.mark.parametrize("query", [split_exact, split_stratified, split_stable_approx])
def test_split_is_not_biased_by_row_id(spark, medium, query):
    split_pdf = query(spark, medium).toPandas()
    for _, half in split_pdf.groupby(
        split_pdf["row_id"] < split_pdf["row_id"].median()
    ):
        assert (half["side"] == "test").mean() == pytest.approx(
            0.4, abs=2 / math.sqrt(len(half))
        )


@pytest.mark.parametrize(
    "assign",
    [
        lambda df, seed: with_exact_split(df, ["id"], 0.4, seed),
        lambda df, seed: with_stable_split(df, ["id"], 0.4, seed),
        lambda df, seed: with_folds(df, ["id"], 3, seed),
    ],
    ids=["exact", "stable", "folds"],
)
def test_assignments_depend_on_seed_but_not_partitioning(spark, assign):
    df = spark.range(500)
    baseline = assign(df, 42).collect()
    assert_rows(
        assign(df.repartition(7).sortWithinPartitions(F.desc("id")), 42), baseline
    )
    assert set(assign(df, 43).collect()) != set(baseline)


def test_stable_split_preserves_assignments_as_table_grows(spark):
    original_df, extended_df = (
        with_stable_split(spark.range(0, size, 2), ["id"], 0.4) for size in (600, 6_000)
    )
    assert set(original_df.collect()) < set(extended_df.collect())


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_folds_are_balanced_within_each_class(spark, request, folder):
    folds_pdf = (
        stratified_folds(spark, request.getfixturevalue(folder))
        .toPandas()
        .sort_values("row_id")
    )
    for _, class_pdf in folds_pdf.groupby("not_fully_paid"):
        fold_sizes = class_pdf["fold"].value_counts()
        assert sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        assert fold_sizes.max() - fold_sizes.min() <= 1
        assert (class_pdf["fold"].diff() % 5).value_counts(normalize=True).max() < 0.35


def test_class_smaller_than_fold_count_gets_distinct_folds(spark):
    folds = [row.fold for row in with_folds(spark.range(3), ["id"], 5).collect()]
    assert len(set(folds)) == 3 and set(folds) <= set(range(5))


def test_rejects_invalid_split_arguments(spark):
    df = spark.range(MAX_STRATA + 1).withColumn("constant", F.lit(1))
    with pytest.raises(ValueError, match="no two rows share"):
        with_exact_split(df, ["constant"], 0.4)
    with pytest.raises(ValueError, match="classes"):
        with_exact_split(df, ["id"], 0.4, stratify_by="id")
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_exact_split(df, ["id"], 1.0)
    with pytest.raises(ValueError, match="two folds"):
        with_folds(df, ["id"], 1)


def test_max_strata_can_be_increased(spark):
    df = spark.range(1_000).selectExpr("id", "id % 100 AS class")
    split_df = with_exact_split(df, ["id"], 0.3, stratify_by="class", max_strata=100)
    assert_rows(
        split_df.where("side = 'test'").groupBy("class").count(),
        [(class_id, 3) for class_id in range(100)],
    )
