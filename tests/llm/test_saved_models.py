"""Test that models give identical predictions after saving and loading. The URLs are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from tabrisk.llm.language import fit_language_profiles, identify_language
from tabrisk.llm.quality import QualityModel, fit_quality_model, score_quality
from tabrisk.llm.saved_models import load_model, save_model
from tabrisk.llm.tables import load_corpus_table
from tabrisk.llm.url_filter import UrlModel, classify_urls
from tests.llm.corpora import table
from tests.support import assert_rows


def test_save_and_load_preserves_predictions(spark, small, tmp_path):
    documents_df = load_corpus_table(spark, small, "documents")
    pages_df = table(
        spark, [(1, "http://a.example/b"), (2, None)], "page_id long, url string"
    )
    cases = [
        (
            score_quality,
            documents_df,
            fit_quality_model(documents_df, load_corpus_table(spark, small, "labels")),
        ),
        (identify_language, documents_df, fit_language_profiles(documents_df)),
        (identify_language, documents_df, fit_language_profiles(documents_df.limit(0))),
        (classify_urls, pages_df, UrlModel([1 / n for n in range(1, 100)], -0.1 - 0.2)),
    ]
    for index, (predict, df, model) in enumerate(cases):
        path = (tmp_path / str(index)).as_uri()
        save_model(spark, model, path)
        assert_rows(
            predict(df, load_model(spark, type(model), path)),
            predict(df, model),
            tolerance=0,
        )


def test_rejects_overwrite_and_loading_wrong_model_type(spark, tmp_path):
    save_model(spark, QualityModel(slope=2.0), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="already exists"):
        save_model(spark, QualityModel(), str(tmp_path))
    assert load_model(spark, QualityModel, str(tmp_path)) == QualityModel(slope=2.0)
    with pytest.raises(FileNotFoundError, match="urls.json"):
        load_model(spark, UrlModel, str(tmp_path))
