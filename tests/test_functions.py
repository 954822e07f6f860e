"""Unit tests for column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tabrisk.functions.columns import column, array_literal
from tabrisk.functions.dates import month_label, utc_date
from tabrisk.functions.draws import random_int, random_fraction
from tabrisk.functions.numeric import bucketize, finite_or_null, rounded_ratio
from tabrisk.functions.text import normalize_text, parse_as, parse_rate
from tabrisk.schemas import DOUBLE, INT
from tabrisk.session import temporary_settings
from tests.support import assert_rows


@pytest.fixture
def maps(spark):
    """Check that ``expression`` maps each key of ``cases`` to its value, with and without ANSI mode."""

    def assert_mapping(expression, data_type, cases):
        df = spark.createDataFrame(
            list(enumerate(cases)), f"number int, value {data_type}"
        )
        for ansi_enabled in ("true", "false"):
            with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
                result_df = df.select("number", expression(F.col("value")))
                assert_rows(result_df, enumerate(cases.values()), tolerance=1e-15)

    return assert_mapping


def test_normalize_text_trims_only_ascii_spaces(maps):
    maps(
        normalize_text,
        "string",
        {" ÉTUDES  ": "études", "a\t": "a\t", "A\xa0": "a\xa0", "  ": "", None: None},
    )


def test_parse_as_double(maps):
    valid = {".1": 0.1, "1.5e-1": 0.15, " -2. ": -2.0, "+3E2": 300.0}
    invalid = [
        "",
        "n/a",
        "12,5",
        "$310.40",
        "11.5%",
        "NaN",
        "Inf",
        "1d",
        "0x1p3",
        "1\n",
        "1\t",
        "١",
        None,
    ]
    maps(
        lambda text: parse_as(text, DOUBLE),
        "string",
        {**valid, **dict.fromkeys(invalid)},
    )


def test_parse_as_int(maps):
    valid = {"+7": 7, " 007 ": 7, "-2147483648": -(2**31)}
    invalid = ["712.5", "2147483648", "1e2"]
    maps(
        lambda text: parse_as(text, INT), "string", {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_rate_divides_only_values_with_percent_sign(maps):
    cases = {
        "11.5%": 0.115,
        " 11.5 % ": 0.115,
        "0.115": 0.115,
        "0.9%": 0.009,
        "11.5": 11.5,
        "%": None,
    }
    maps(parse_rate, "string", cases)


def test_finite_or_null(maps):
    maps(
        finite_or_null,
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_bucketize_assigns_boundary_value_to_upper_bucket(maps):
    cases = {
        0.0999: "low",
        0.1: "medium",
        0.15: "high",
        math.nan: "high",
        None: "unknown",
    }
    maps(
        lambda rate: bucketize(rate, [0.1, 0.15], ["low", "medium", "high"], "unknown"),
        "double",
        cases,
    )


@pytest.mark.parametrize(
    "edges, labels", [([1, 2], ["a", "b"]), ([2, 1], ["a", "b", "c"])]
)
def test_bucketize_rejects_invalid_edges_or_labels(spark, edges, labels):
    with pytest.raises(ValueError, match="ascending"):
        bucketize(F.col("value"), edges, labels, None)


def test_rounded_ratio_rounds_exact_quotient_half_up(maps):
    just_below_half = (145 * 10**12 - 1, 10**15)
    cases = {
        (29, 200): 0.15,
        (-29, 200): -0.15,
        just_below_half: 0.14,
        (1, 0): None,
        (None, 5): None,
    }
    maps(
        lambda pair: rounded_ratio(pair["a"], pair["b"], 2),
        "struct<a: bigint, b: bigint>",
        cases,
    )


def test_date_functions_ignore_session_time_zone(spark, maps):
    timestamps = [
        datetime(2025, 3, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        maps(
            utc_date,
            "timestamp",
            {timestamp: timestamp.date() for timestamp in timestamps},
        )
        months = {
            date(2025, 3, 1): "2025-03",
            date(987, 12, 31): "0987-12",
            None: "unknown",
        }
        maps(month_label, "date", months)


def test_special_characters_in_column_names_and_literals_need_no_escaping(spark):
    name = 'a.b `c` "d" \\ 学'
    df = spark.range(1).toDF(name).select(column(name), array_literal([name], "string"))
    assert_rows(df, [(0, [name])])


def test_random_values_are_uniform_and_independent_for_evenly_spaced_keys(spark):
    random_df = spark.range(0, 40_000 * 1024, 1024).select(
        "id",
        random_fraction(["id"], 42, "one").alias("one"),
        random_fraction(["id"], 42, "other").alias("other_use"),
        random_fraction(["id"], 43, "one").alias("other_seed"),
        random_int(4, ["id"], 42, "quarter").alias("quarter"),
    )
    values = random_df.toPandas()
    assert values["one"].between(0, 1, inclusive="left").all()
    assert values["one"].quantile([0.1, 0.5, 0.9]).tolist() == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.01
    )
    assert values["quarter"].value_counts(normalize=True).tolist() == pytest.approx(
        [0.25] * 4, abs=0.01
    )
    assert values.corr()["one"].drop("one").abs().max() < 0.02
