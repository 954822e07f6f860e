"""Tests that random forest training and scoring optimisations take effect without changing scores."""

from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.ml.regression import RandomForestRegressor

from tabrisk.models import forest
from tabrisk.models.features import FeatureEncoder, FeatureConfig
from tabrisk.models.forest import ForestSettings, fit_forest
from tabrisk.models.tuning import held_out_scores
from tabrisk.plans import training
from tabrisk.schemas import LABEL
from tests.support import assert_rows

TWO_MEASURES = FeatureConfig(["dti", "fico"])
SMALL_FOREST = ForestSettings(max_depth=2, num_trees=3)
DEEP_FOREST = ForestSettings(max_depth=11, num_trees=5)


@pytest.fixture
def loans(spark):
    # Synthetic loan records.
    return spark.range(600, numPartitions=2).selectExpr(
        "id AS row_id",
        "get(array('car', 'boat'), int(id % 3)) AS purpose",
        "pmod(hash(id, 1), 2) * 40D + id % 11 AS dti",
        "pmod(hash(id, 2), 2) * 200 + 600 + id % 13 AS fico",
        f"int(pmod(hash(id, 3), 4) = 0) AS {LABEL}",
    )


@pytest.fixture
def nodes_kept(monkeypatch):
    """Record whether ``cacheNodeIds`` is enabled for each random forest fit."""
    cache_flags = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, train_df):
        cache_flags.append(regressor.getCacheNodeIds())
        return original_fit(regressor, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return cache_flags


def score_with_and_without_memory_limit(training_set, loans, monkeypatch):
    unconstrained_model = training_set.fit(DEEP_FOREST)
    monkeypatch.setattr(forest, "free_cache_bytes", lambda spark: 1_000, raising=False)
    return [
        forest.score(model, loans)
        for model in (unconstrained_model, training_set.fit(DEEP_FOREST))
    ]


def test_node_ids_are_cached_only_for_large_forest_with_enough_memory(
    loans, nodes_kept, monkeypatch
):
    fit_forest(
        loans, replace(DEEP_FOREST, max_depth=2), weighted=True, features=TWO_MEASURES
    )
    training_set = training.balance(loans, "weights", features=TWO_MEASURES)
    assert_rows(
        *score_with_and_without_memory_limit(training_set, loans, monkeypatch),
        tolerance=0,
    )
    assert nodes_kept == [False, True, False]


def test_similar_loans_are_scored_consecutively_within_partitions(
    spark, loans, tmp_path, monkeypatch
):
    staged_path = str(tmp_path / "staged")
    score_calls = []

    def spy_score(model, df):
        score_calls.append(
            (
                model,
                df.selectExpr(
                    "spark_partition_id()", "purpose", "dti > 25", "fico > 700"
                ).collect(),
            )
        )
        return forest.score(model, df)

    monkeypatch.setattr(training, "score", spy_score)
    loans.write.parquet(staged_path)
    models_dir = str(tmp_path / "models")
    run = training.run_training(
        spark,
        staged_path,
        models_dir,
        "oversample",
        SMALL_FOREST,
        features=TWO_MEASURES,
    )
    ((model, group_keys),) = score_calls
    assert_rows(
        *[
            df.select("row_id", "probability")
            for df in (run.scores, forest.score(model, loans))
        ],
        0,
    )
    assert len(list(groupby(group_keys))) == len(set(group_keys))


def test_candidates_reuse_encoded_folds_without_changing_scores(loans, monkeypatch):
    candidates = [SMALL_FOREST, replace(SMALL_FOREST, num_trees=5)]
    encode_calls = []
    encode = FeatureEncoder._transform

    def spy_encode(encoder, df):
        encode_calls.append(df)
        return encode(encoder, df)

    monkeypatch.setattr(FeatureEncoder, "_transform", spy_encode)
    all_trials_df = held_out_scores(loans, candidates, folds=2, features=TWO_MEASURES)
    assert len(encode_calls) == 4
    single_trial_df = held_out_scores(
        loans, candidates[1:], folds=2, features=TWO_MEASURES
    )
    assert_rows(
        all_trials_df.filter("trial = 1").drop("trial"),
        single_trial_df.drop("trial"),
        tolerance=0,
    )


def test_node_id_caching_does_not_change_scores_with_smote(
    loans, nodes_kept, monkeypatch
):
    training_set = training.balance(loans, "smote", features=TWO_MEASURES)
    assert_rows(
        *score_with_and_without_memory_limit(training_set, loans, monkeypatch),
        tolerance=0,
    )
    assert nodes_kept == [True, False] and training_set.size > loans.count()
