"""Tests for range-partitioned running totals, ranks, quantiles and random indexes against plain windows and NumPy."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabrisk.operators.ordering import with_random_index, with_rank, with_running_totals
from tabrisk.operators.quantiles import exact_quantiles
from tabrisk.queries.sampling import shuffle_reindex
from tabrisk.session import temporary_settings
from tests.support import assert_rows, largest_partition_share

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return skewed data: two thirds of the rows in one group, a fifth in the null group, and many small groups."""
    team = F.when(F.col("id") % 3 > 0, "huge").when(
        F.col("id") % 5 < 2, (F.col("id") % 97).cast("string")
    )
    return spark.range(3_000).select(
        "id", team.alias("team"), (F.col("id") * 7 % 11).alias("amount")
    )


@pytest.mark.parametrize("by", [["team"], []])
def test_running_totals_match_window_function(skewed, by):
    window = Window.partitionBy(*by)
    running_total = F.sum("amount").over(window.orderBy(F.desc("id")))
    group_total = F.sum("amount").over(window)
    result_df = with_running_totals(skewed, by, [-F.col("id")], ["amount"])
    assert_rows(result_df, skewed.select("*", running_total, group_total))


def test_rank_spreads_skewed_group_across_partitions(skewed):
    ranked_df = with_rank(skewed, ["team"], ["amount", "id"], "place")
    expected_rank = F.row_number().over(
        Window.partitionBy("team").orderBy("amount", "id")
    )
    assert_rows(ranked_df, skewed.select("*", expected_rank))
    assert largest_partition_share(ranked_df) < 0.2


def test_rank_handles_special_values_at_partition_boundaries(spark):
    values = [None, math.nan, math.inf, -math.inf, 0.0, 5e-324, 0.1 + 0.2]
    teams = [None, "", '"\\', "\U0001f642", "～"]
    df = spark.createDataFrame(
        list(product(teams, values)), "team string, value double"
    )
    expected_rank = F.row_number().over(Window.partitionBy("team").orderBy("value"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "35"}):
        assert_rows(
            with_rank(df, ["team"], ["value"], "place"), df.select("*", expected_rank)
        )
    assert with_rank(df.limit(0), ["team"], ["value"], "place").isEmpty()


def test_exact_quantiles_match_numpy(skewed):
    fractions = {
        "lowest": 0.0,
        "tenth": 0.1,
        "median": 0.5,
        "most": 0.999,
        "highest": 1.0,
    }
    df = skewed.withColumn("value", F.floor(F.sqrt("id") * 9) / 7)
    expected = [
        (team, *np.quantile(group_values, list(fractions.values())).tolist())
        for team, group_values in df.groupBy("team")
        .agg(F.collect_list("value"))
        .collect()
    ]
    assert_rows(exact_quantiles(df, ["team"], "value", fractions), expected)


def test_random_index_is_permutation_uncorrelated_with_key(spark, medium):
    shuffled_pdf = shuffle_reindex(spark, medium).toPandas()
    assert sorted(shuffled_pdf["row_index"]) == list(range(len(shuffled_pdf)))
    assert abs(
        shuffled_pdf["row_id"].rank().corr(shuffled_pdf["row_index"])
    ) < 4 / math.sqrt(len(shuffled_pdf))


def test_random_index_depends_on_seed_but_not_partitioning(spark, skewed):
    baseline_rows = with_random_index(skewed, ["id"]).collect()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_rows(
            with_random_index(skewed.repartition(5, "amount"), ["id"]), baseline_rows
        )
    assert (
        len(
            set(with_random_index(skewed, ["id"], seed=1).collect())
            & set(baseline_rows)
        )
        < 10
    )


def test_shuffle_reindex_handles_empty_input(spark, empty):
    assert shuffle_reindex(spark, empty).isEmpty()
