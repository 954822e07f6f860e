"""Tests for default rate and median aggregation across group sizes."""

import math

import pytest
from pyspark.sql import functions as F
from tabrisk.operators.quantiles import LARGE_GROUP_ROWS, in_large_group
from tabrisk.schemas import LABEL
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_loans(spark, count, broker_expr):
    label = (F.col("id") % 7 == 0).cast("int").alias(LABEL)
    return spark.range(count, numPartitions=4).select(
        F.expr(broker_expr).alias("broker"), F.sin("id").alias("rate"), label
    )


@pytest.fixture
def skewed(spark):
    """Return loans with distinct rates: one large broker group, an equally large null group and many small groups."""
    return make_loans(
        spark,
        9 * LARGE_GROUP_ROWS,
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 701 END",
    )


def test_in_large_group_selects_all_rows_of_large_groups(skewed):
    large_groups_df = skewed.filter(in_large_group(skewed, ["broker"]))
    assert_rows(
        large_groups_df.groupBy("broker").count(),
        [(-1, 3 * LARGE_GROUP_ROWS), (None, 3 * LARGE_GROUP_ROWS)],
    )
