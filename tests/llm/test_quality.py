"""Test the compression-based quality classifier: held-out accuracy, calibration and edge cases."""

import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabrisk.llm import queries
from tabrisk.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tabrisk.sources.tables import table_path
from tests.llm.corpora import generate_prose, generate_spam, table
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, quality int"
EXAMPLES = [
    (doc_id, generate_spam(doc_id) if doc_id % 4 == 0 else generate_prose(doc_id))
    for doc_id in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(table(spark, EXAMPLES), table(spark, LABELS, LABEL_SCHEMA))


def test_held_out_predictions_are_accurate_and_calibrated(spark, large):
    scores = queries.quality_scores(spark, large).toPandas()
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores["doc_id"]
    ]
    assert (
        scores["score"].between(0, 1).all()
        and (scores["predicted"] == (scores["score"] >= 0.5)).all()
    )
    held_out_scores = scores[scores["held_out"]].merge(
        pd.read_parquet(table_path(large, "labels"))
    )
    positive_rates = held_out_scores.groupby("quality")["predicted"].mean()
    assert positive_rates[1] >= 0.99 and positive_rates[0] <= 0.05
    assert ((held_out_scores["score"] - held_out_scores["quality"]) ** 2).mean() < 0.01


def test_scores_ignore_held_out_labels_and_extra_columns(spark, small, tmp_path):
    documents_df, labels_df = (
        spark.read.parquet(table_path(small, name)) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_df.write.parquet(table_path(str(tmp_path), "labels"))
    documents_df.select("doc_id", "text").repartition(3).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, small),
        tolerance=0,
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    spam_with_prose_prefix = f"{generate_prose(1, 20_000)} {generate_spam(2, 400_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "the"),
        (4, spam_with_prose_prefix),
        (5, generate_prose(500)),
        (5, generate_prose(500)),
        (None, generate_spam(501)),
    ]
    documents_df = table(spark, rows)
    scored_df = score_quality(documents_df, model)
    assert scored_df.columns == documents_df.columns
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(1, 0), (2, 0), (3, 1), (4, 0), (5, 1), (5, 1), (None, 0)],
    )
    assert_rows(
        filter_by_quality(documents_df, model), documents_df.where("doc_id IN (3, 5)")
    )
    assert score_quality(table(spark, []), model).isEmpty()


def test_fit_ignores_duplicates_nulls_and_invalid_or_unmatched_labels(spark, model):
    documents_df = table(
        spark,
        [
            *EXAMPLES[::-1],
            *EXAMPLES[:9],
            (None, "a"),
            (200, None),
            (201, ""),
            (202, "b"),
        ],
    )
    labels_df = table(
        spark,
        [
            *LABELS,
            *LABELS[:9],
            (None, 0),
            (200, 0),
            (201, 1),
            (202, None),
            (202, 2),
            (203, 1),
        ],
        LABEL_SCHEMA,
    )
    assert fit_quality_model(documents_df, labels_df) == model


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_example_bytes": 8_000}])
def test_fits_model_on_tiny_sample(spark, bound):
    fitted_model = fit_quality_model(
        table(spark, EXAMPLES), table(spark, LABELS, LABEL_SCHEMA), **bound
    )
    prose_savings, spam_savings = fitted_model.savings(
        [generate_prose(900).encode(), generate_spam(901).encode()]
    )
    assert (
        len(fitted_model.good_dictionary) <= 8_000
        and prose_savings > spam_savings
        and fitted_model.slope > 0
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1)]])
def test_accepts_all_documents_when_a_class_is_missing(spark, labels):
    documents_df = table(spark, EXAMPLES[:4])
    fitted_model = fit_quality_model(documents_df, table(spark, labels, LABEL_SCHEMA))
    assert fitted_model == QualityModel()
    assert_rows(
        score_quality(documents_df, fitted_model).select("score", "predicted"),
        [(0.5, 1)] * 4,
    )
