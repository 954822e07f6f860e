"""Test the physical plan properties that the corpus operators rely on to scale."""

import re

import pytest

from tabrisk.llm import queries
from tabrisk.llm.jaccard import JaccardJoin
from tabrisk.llm.language import (
    fit_language_profiles,
    identify_language,
    filter_by_language,
)
from tabrisk.llm.quality import QualityModel, filter_by_quality, score_quality
from tabrisk.llm.tables import load_corpus_table
from tests.support import find_bottlenecks, collect_plan_nodes, get_executed_plan


@pytest.fixture
def documents(spark, small):
    return load_corpus_table(spark, small, "documents")


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.token_counts,
        queries.jaccard_components,
        queries.benchmark_contamination,
    ],
)
def test_plan_has_no_single_partition_bottleneck_or_cross_join(
    spark, small, tmp_path, query
):
    assert not find_bottlenecks(
        collect_plan_nodes(spark, lambda: query(spark, small).collect(), tmp_path)
    )


def test_text_classification_uses_one_python_udf_and_no_shuffle(documents):
    profiles = fit_language_profiles(documents)
    result_dfs = [
        operator(documents, QualityModel())
        for operator in (score_quality, filter_by_quality)
    ]
    result_dfs += [
        operator(documents, profiles)
        for operator in (identify_language, filter_by_language)
    ]
    for plan in map(get_executed_plan, result_dfs):
        assert plan.count("in_slices(") == 1 and "Exchange" not in plan


def test_jaccard_join_reuses_text_shuffle_across_both_passes(
    spark, documents, tmp_path
):
    nodes = collect_plan_nodes(spark, lambda: JaccardJoin(documents), tmp_path)
    shuffles = {
        node["simpleString"]
        for node in nodes
        if re.match("Exchange (?!Single)", node["simpleString"])
    }
    assert sorted(re.search(r"\((\w+)#", shuffle)[1] for shuffle in shuffles) == [
        "bucket",
        "chunk",
        "chunk",
    ]
