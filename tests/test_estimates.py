"""Tests that single-pass approximations stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabrisk.operators.cleaning import filter_valid_category
from tabrisk.operators.evaluation import curve_areas, estimate_roc_auc
from tabrisk.operators.profiling import approximate_quartiles
from tabrisk.operators.quantiles import QUARTILES
from tabrisk.queries.evaluation import roc_auc, roc_auc_approx
from tabrisk.queries.profiling import quartiles_by_purpose_approx
from tabrisk.schemas import MEASURES
from tabrisk.sources.tables import load_table
from tests.support import assert_rows

AUC_TOLERANCE = 0.0012
RANK_TOLERANCE = 0.001


def assert_quartiles_within_bound(approx_df, source_df, columns):
    values = source_df.toPandas().melt("purpose", list(columns), "column_name")
    groups = values[np.isfinite(values["value"].astype(float))].groupby(
        ["purpose", "column_name"]
    )["value"]
    estimates_by_group = {
        (row.purpose, row.column_name): row for row in approx_df.collect()
    }
    assert set(estimates_by_group) == set(groups.groups)
    for key, group_values in groups:
        row, size = estimates_by_group[key], len(group_values)
        assert row.value_count == size
        assert group_values.min() <= row.p25 <= row.p50 <= row.p75 <= group_values.max()
        for name, fraction in QUARTILES.items():
            assert (group_values < row[name]).sum() <= (
                fraction + RANK_TOLERANCE
            ) * size + 1
            assert (group_values <= row[name]).sum() >= (
                fraction - RANK_TOLERANCE
            ) * size - 1


@pytest.mark.parametrize("folder", ["medium", "awkward", "empty"])
def test_approx_quartiles_by_purpose(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loans = filter_valid_category(load_table(spark, data_dir, "loans")).select(
        "purpose", *MEASURES
    )
    assert_quartiles_within_bound(
        quartiles_by_purpose_approx(spark, data_dir), loans, MEASURES
    )


def test_approx_quartiles_of_large_groups_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("tabrisk.operators.quantiles._TASKS_MERGED_AT_ONCE", 5)
    df = spark.range(400_000, numPartitions=23).select(
        (F.col("id") % 10 == 0).cast("string").alias("purpose"),
        F.col("id").cast("double").alias("ascending"),
        F.exp(F.randn(1) * 8).alias("lopsided"),
        F.floor(F.rand(2) * 4).cast("double").alias("tied"),
    )
    columns = df.columns[1:]
    assert_quartiles_within_bound(
        approximate_quartiles(df, ["purpose"], columns), df, columns
    )


@pytest.mark.parametrize("folder", ["medium", "awkward", "empty"])
def test_approx_roc_auc_by_scorecard(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx_df = roc_auc_approx(spark, data_dir)
    exact_df = roc_auc(spark, data_dir)
    assert_rows(approx_df.drop("roc_auc"), exact_df.drop("roc_auc"))
    assert_rows(approx_df, exact_df, tolerance=AUC_TOLERANCE)


def test_approx_roc_auc_with_clustered_scores_ties_and_class_imbalance(spark):
    rng = np.random.default_rng(3)
    label = (rng.random(120_000) < 0.1).astype(int)
    signal = rng.normal(size=len(label)) + label
    models = {
        "crowded": (label, 0.5 + signal * 1e-12),
        "tied": (label, np.round(signal) / 20 + 0.5),
        "constant": (label, np.zeros(len(label))),
        "three defaults": ((np.arange(len(label)) < 3).astype(int), signal),
    }
    scores_pdf = pd.concat(
        pd.DataFrame({"model": name, "label": labels, "probability": probabilities})
        for name, (labels, probabilities) in models.items()
    )
    scores_df = spark.createDataFrame(scores_pdf).repartition(11)
    assert_rows(
        estimate_roc_auc(scores_df, ["model"]),
        curve_areas(scores_df, ["model"]).drop("pr_auc"),
        AUC_TOLERANCE,
    )
