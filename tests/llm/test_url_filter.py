"""Test URL filtering rules and the n-gram model. All URLs are synthetic."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabrisk.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.corpora import generate_prose, table
from tests.support import assert_rows

PAGE = "page_id long, url string"
LABELLED = "url string, verdict string"


def generate_labelled_urls(seed):
    for index, site_name in enumerate(generate_prose(seed, 90).split()):
        yield [
            (f"https://{site_name}-casino.example/{index}", BLOCK),
            (f"http://www.{site_name}.example/buy-pills/{index}", BLOCK),
            *[(f"https://{site_name}.example/articles/{index}", ALLOW)] * 2,
            *[(f"http://www.{site_name}-news.example/{index}", ALLOW)] * 2,
        ][index % 6]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, BLOCK),
        ("no scheme", BLOCK),
        ("http://a.example/", None),
        ("http://b.example/", "maybe"),
    ]
    return fit_url_model(
        table(
            spark,
            [*generate_labelled_urls(1), *generate_labelled_urls(1), *invalid_rows],
            LABELLED,
        )
    )


def test_classifies_unseen_sites_by_host_and_path(spark, model):
    urls, verdicts = zip(*generate_labelled_urls(2))
    classified_df = classify_urls(table(spark, list(enumerate(urls)), PAGE), model)
    assert_rows(classified_df.select("page_id", "verdict"), enumerate(verdicts))


def test_classifies_urls_in_session_with_observed_metrics(spark, model):
    pages_df = table(spark, [(1, "http://casino.example/buy-pills/")], PAGE)
    pages_df.observe(Observation(), F.count("*")).collect()
    assert classify_urls(pages_df, model).first().verdict == BLOCK


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "a.test", "/en/"),
        UrlRule(ALLOW, "www.a.test", "/en/"),
        *[UrlRule(verdict, "tie.test", "") for verdict in (ALLOW, BLOCK)],
    ]
    expected = {
        "http://casino.test/buy-pills/": ("test/", ALLOW),
        "http://A.Test/en/articles": ("a.test/en/", BLOCK),
        "http://x.a.test/en/": ("a.test/en/", BLOCK),
        "http://xa.test/en/": ("test/", ALLOW),
        "http://a.test/EN/": ("test/", ALLOW),
        "http://m.www.a.test/en/1": ("www.a.test/en/", ALLOW),
        "http://tie.test": ("tie.test", BLOCK),
        "http://best-casino.test?/en/": (None, BLOCK),
    }
    classified_df = classify_urls(
        table(spark, list(enumerate(expected)), PAGE), model, rules
    )
    assert_rows(
        classified_df.select("page_id", "rule", "verdict"),
        [(page_id, *row) for page_id, row in enumerate(expected.values())],
    )


def test_handles_edge_case_urls(spark, model):
    expected_parts = {
        None: ("", ""),
        "": ("", ""),
        "a.example/path": ("", ""),
        "://": ("", ""),
        "HTTP://User@ÄB.Example:80/A b\n/?q=://x#f": ("user@Äb.example:80", "/A b\n/"),
        "x?y://h#/p": ("h", ""),
        "http://h/" + "é/" * 100_000: ("h", "/" + "é/" * 100_000),
    }
    classified_df = classify_urls(
        table(spark, [(None, url) for url in expected_parts] * 2, PAGE), model
    )
    assert_rows(classified_df.select("host", "path"), list(expected_parts.values()) * 2)
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in classified_df.collect()
    )
    assert classify_urls(table(spark, [], PAGE), model).isEmpty()


def test_rejects_missing_classes_and_invalid_rules(spark):
    for rows in ([], [("http://a.example/", ALLOW)]):
        with pytest.raises(ValueError, match="both allow and block"):
            fit_url_model(table(spark, rows, LABELLED))
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "example")
