"""Tests for applying encodings and scaling to new data, and for the underlying lookup join."""

import math

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tabrisk.operators.encoding import (
    CategoryNumbering,
    TargetEncoding,
    list_categories,
    merge_rare_categories,
    one_hot,
)
from tabrisk.operators.lookup import join_lookup
from tabrisk.operators.scaling import Standardizer
from tabrisk.queries.encoding import feature_matrix
from tabrisk.schemas import MEASURES
from tests.support import assert_rows, get_executed_plan, largest_partition_share


def test_one_hot_preserves_special_characters_and_other_columns(spark):
    df = spark.createDataFrame(
        [("tools, used", 1), ("misc.", 2), (None, 3)], "purpose string, id int"
    )
    encoded_df = one_hot(df, "purpose", list_categories(df, "purpose"))
    assert encoded_df.dtypes == [
        ("id", "int"),
        ("purpose_misc.", "int"),
        ("purpose_tools, used", "int"),
    ]
    assert_rows(encoded_df, [(1, 0, 1), (2, 1, 0), (3, 0, 0)])


def test_list_categories_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="CategoryNumbering"):
        list_categories(spark.range(11), "id", limit=10)


def test_category_exactly_at_min_share_is_not_rare(spark):
    words = [("edge",)] * 7 + [("rare",)] * 6 + [("common",)] * 87 + [(None,)] * 50
    merged_df = merge_rare_categories(
        spark.createDataFrame(words, "word string"), "word", min_share=0.07
    ).distinct()
    assert_rows(
        merged_df, [("edge", False), ("other", True), ("common", False), (None, False)]
    )


def test_saved_category_numbering_encodes_new_data(spark, tmp_path):
    path = str(tmp_path / "numbering")
    CategoryNumbering.learn(
        spark.createDataFrame([(10,), (9,), (9,), (None,)], "broker int"),
        "broker",
        path,
    )
    numbering = CategoryNumbering.load(spark, path)
    new_df = spark.createDataFrame([(10,), (11,)], "broker int")
    assert_rows(numbering.apply(new_df), [(10, 2, 1), (11, 2, None)])
    vectors = dict(numbering.apply_as_vector(new_df, "vector").collect())
    assert vectors == {10: SparseVector(2, {1: 1.0}), 11: SparseVector(2, {})}


def test_saved_target_encoding_encodes_new_data(spark, tmp_path):
    outcomes = [("a", 1), ("a", 1), ("a", 2), ("b", 0), (None, 0)]
    train_df = spark.createDataFrame(outcomes, "broker string, label int")
    TargetEncoding.learn(train_df, "broker", "label", str(tmp_path / "rates"))
    new_df = spark.createDataFrame([("a",), ("new",), (None,)], "broker string")
    encoded_df = TargetEncoding.load(spark, str(tmp_path / "rates")).apply(
        new_df, smoothing=2
    )
    assert_rows(encoded_df, [("a", 2, 0.75), ("new", 0, 0.5), (None, 0, 0.5)])


def test_saved_standardizer_scales_new_data(spark, tmp_path):
    schema = "varied double, constant double, lone double"
    train_rows = [
        (1.0, 0.1, 5.0),
        (3.0, 0.1, None),
        (5.0, 0.1, math.nan),
        (math.inf, 0.1, None),
    ]
    train_df = spark.createDataFrame(train_rows, schema)
    Standardizer.learn(train_df, train_df.columns).save(
        spark, str(tmp_path / "scaling")
    )
    new_df = spark.createDataFrame(
        [(7.0, 9.0, 9.0), (math.nan, None, -math.inf)], schema
    )
    scaled_df = Standardizer.load(spark, str(tmp_path / "scaling")).apply(new_df)
    assert_rows(scaled_df, [(2.0, 0.0, 0.0), (None, None, None)])


def test_feature_matrix_stores_feature_names_in_metadata(spark, small):
    features_df = feature_matrix(spark, small)
    names = features_df.schema["features"].metadata["names"]
    assert names[:6] == list(MEASURES) and names[6:] == sorted(names[6:])
    assert "purpose_educational" in names and len(names) == len(
        features_df.first().features
    )


@pytest.fixture
def skewed_join(spark, many_partitions):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    df = spark.range(9_000).select("id", join_key.alias("key"))
    return df, spark.range(400).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("value")
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed_join):
    df, lookup_df = skewed_join
    joined_df = join_lookup(df, lookup_df, "key")
    assert_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert "Exchange hashpartitioning" not in get_executed_plan(joined_df)


def test_large_lookup_join_spreads_hot_keys_across_partitions(skewed_join):
    df, lookup_df = skewed_join
    joined_df = join_lookup(df, lookup_df, "key", broadcast_bytes=1_000)
    baseline_df = df.join(lookup_df, "key", "left")
    assert_rows(joined_df, baseline_df)
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < 0.33
        < largest_partition_share(baseline_df)
    )


@pytest.mark.parametrize(
    "holder", ["map(1, {})", "struct(array(map(1, {})))", "cast({} AS variant)"]
)
def test_lookup_join_avoids_skew_when_rows_differ_only_in_map_or_variant(
    spark, many_partitions, holder
):
    df = spark.range(3_000).selectExpr("0L AS key", f"{holder.format('id')} AS held")
    joined_df = join_lookup(
        df,
        spark.range(2).selectExpr("id AS key", "id + 5 AS found"),
        "key",
        broadcast_bytes=0,
    )
    assert_rows(joined_df.groupBy("found").count(), [(5, 3_000)])
    assert largest_partition_share(joined_df.select("found")) < 0.25
