"""Tests for the loan default model: holdout performance, reproducibility, data leakage, and persistence."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabrisk.models.categories import INDICATORS, RATE, CategoricalFeature
from tabrisk.models.features import FeatureConfig
from tabrisk.models.forest import ForestSettings, feature_importances, fit_forest, score
from tabrisk.models.registry import ModelRegistry
from tabrisk.models.tuning import (
    Trial,
    select_best_trial,
    grid_settings,
    random_settings,
)
from tabrisk.plans.model_selection import run_cross_validation, run_search
from tabrisk.plans.training import (
    BALANCING_METHODS,
    export_cleaned_csv,
    run_training,
    run_training_balanced_first,
    with_stratified_split,
)
from tabrisk.queries import training as queries
from tabrisk.queries.sql import load_sql, with_shared_ctes
from tabrisk.schemas import LABEL, MEASURES
from tabrisk.sinks.files import write_files
from tabrisk.sources.tables import load_table, table_path
from tests.support import assert_rows, roc_auc_by_ranks, run_sql

MIN_AUC = 0.75
TINY_FOREST = ForestSettings(max_depth=3, num_trees=5)
DELIVERED_CLASS_SIZES_SQL = f"""
    SELECT count(*) AS size
    FROM (SELECT DISTINCT id, purpose, {", ".join(MEASURES)}, {LABEL} FROM typed_loans WHERE source = 'csv')
    WHERE trim(lower(purpose), ' ') NOT IN ('', 'null') AND {LABEL} IN (0, 1)
    GROUP BY {LABEL} ORDER BY {LABEL}
"""


def read_labelled_loans(data_dir):
    loans = pd.read_parquet(table_path(data_dir, "staged_loans"))
    return loans[loans[LABEL].isin([0, 1])]


def compute_test_auc(scores):
    test_scores = scores[scores["side"] == "test"]
    return roc_auc_by_ranks(test_scores[LABEL], test_scores["probability"])


def assert_valid_scores(scores):
    assert scores["probability"].between(0, 1).all()
    assert (scores["prediction"] == (scores["probability"] > 0.5)).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.train_forest_weighted,
        queries.train_forest_smote,
        queries.train_forest_split_first,
    ],
)
def test_forests_meet_min_auc_on_holdout_set(spark, medium, events, query):
    scores = query(spark, medium).toPandas()
    assert sorted(scores["row_id"]) == sorted(read_labelled_loans(medium)["row_id"])
    for _, class_scores in scores.groupby(LABEL):
        assert (class_scores["side"] == "test").sum() == math.ceil(
            len(class_scores) * 2 / 5
        )
    assert_valid_scores(scores)
    assert compute_test_auc(scores) >= MIN_AUC

    assert events("curve_areas")[0]["rows"][0]["roc_auc"] == pytest.approx(
        compute_test_auc(scores)
    )
    report = {row["entry"]: row for row in events("classification_report")[0]["rows"]}
    test_positives = scores.query(f"side == 'test' & {LABEL} == 1")
    assert report["1"]["recall"] == pytest.approx(test_positives["prediction"].mean())
    assert events("confusion_matrix") and events("version_published")


def test_oversampling_before_split_leaks_duplicates_across_train_and_test(
    spark, medium, events
):
    scores = queries.train_forest_oversampled(spark, medium).toPandas()
    repaid_count = int((read_labelled_loans(medium)[LABEL] == 0).sum())
    assert sorted(scores["row_index"]) == list(range(2 * repaid_count))
    assert (scores["side"] == "test").sum() == math.ceil(len(scores) * 2 / 5)
    assert_valid_scores(scores)
    assert compute_test_auc(scores) >= MIN_AUC
    distinct_per_loan = scores.groupby("row_id").nunique()
    assert (
        distinct_per_loan["probability"].max() == 1
        and distinct_per_loan["side"].max() == 2
    )
    assert events("class_sizes")[0]["after"] == {"0": repaid_count, "1": repaid_count}


@pytest.mark.parametrize("method", BALANCING_METHODS)
def test_model_is_independent_of_test_rows_and_file_layout(
    spark, awkward, tmp_path, method
):
    split_df = with_stratified_split(load_table(spark, awkward, "staged_loans"))
    is_test = F.col("side") == "test"
    perturbed_cols = {
        name: F.when(is_test, 12_345).otherwise(F.col(name)) for name in MEASURES
    }
    perturbed_cols["purpose"] = F.when(is_test, "only in test").otherwise(
        F.col("purpose")
    )
    write_files(
        split_df.withColumns(perturbed_cols).drop("side"),
        str(tmp_path / "scrambled"),
        files=3,
    )

    paths = (table_path(awkward, "staged_loans"), str(tmp_path / "scrambled"))
    runs = [
        run_training(spark, path, str(tmp_path / "models"), method, TINY_FOREST)
        for path in paths
    ]
    assert_rows(*[run.scores.where("side = 'train'") for run in runs], tolerance=0)
    assert [run.version for run in runs] == [1, 2]


def test_trains_from_csv_without_key_column(spark, medium, tmp_path):
    write_files(
        load_table(spark, medium, "staged_loans").drop("row_id"),
        str(tmp_path / "csv"),
        "csv",
    )
    settings = ForestSettings(num_trees=20)
    registry_path = str(tmp_path / "models")
    run = run_training(
        spark,
        str(tmp_path / "csv"),
        registry_path,
        settings=settings,
        file_format="csv",
    )
    assert (
        run.scores.count() == len(read_labelled_loans(medium))
        and run.roc_auc >= MIN_AUC
    )


def test_training_requires_both_classes_and_valid_balancing_method(
    spark, small, tmp_path
):
    repaid_path = str(tmp_path / "repaid")
    registry_path = str(tmp_path / "models")
    write_files(
        load_table(spark, small, "staged_loans").where(f"{LABEL} = 0"), repaid_path
    )
    for method in BALANCING_METHODS:
        with pytest.raises(ValueError, match="Both classes"):
            run_training(spark, repaid_path, registry_path, method, TINY_FOREST)
    with pytest.raises(ValueError, match="Both classes"):
        run_training_balanced_first(spark, repaid_path, registry_path, TINY_FOREST)
    with pytest.raises(ValueError, match="Unknown balancing method"):
        run_training(spark, repaid_path, registry_path, "undersample")


def test_csv_to_model_end_to_end(spark, medium):
    report = queries.csv_to_model(spark, medium).toPandas()
    assert report["label"].tolist() == [0, 1]
    class_counts = report["support"] + report["train_rows"]
    assert (
        class_counts.tolist()
        == run_sql(with_shared_ctes(DELIVERED_CLASS_SIZES_SQL), medium)[
            "size"
        ].to_pylist()
    )
    assert report.equals(queries.csv_to_model(spark, medium).toPandas())
    assert report["support"].tolist() == [
        math.ceil(count * 2 / 5) for count in class_counts
    ]
    assert report["predicted"].sum() == report["support"].sum()
    assert report["precision"].tolist() == pytest.approx(
        (report["correct"] / report["predicted"]).tolist()
    )
    assert report["recall"].tolist() == pytest.approx(
        (report["correct"] / report["support"]).tolist()
    )
    assert report["roc_auc"].nunique() == 1 and report["roc_auc"][0] >= MIN_AUC


def test_every_balancing_method_improves_recall_over_baseline(spark, medium):
    metrics = queries.compare_balancing(spark, medium).toPandas().set_index("method")
    repaid_count, defaulted_count = (
        (read_labelled_loans(medium)[LABEL] == label).sum() * 3 // 5 for label in (0, 1)
    )
    assert metrics["train_rows"].to_dict() == {
        "none": repaid_count + defaulted_count,
        "weights": repaid_count + defaulted_count,
        "oversample": 2 * repaid_count,
        "smote": 2 * repaid_count,
    }
    assert set(metrics["test_rows"]) == {
        len(read_labelled_loans(medium)) - repaid_count - defaulted_count
    }
    assert (metrics["roc_auc"] >= MIN_AUC).all()
    assert (metrics["recall"].drop("none") > metrics["recall"]["none"] + 0.2).all()


def test_cross_validation_scores_every_loan_once(spark, medium, events):
    scores = queries.forest_cross_validate(spark, medium).toPandas()
    assert sorted(scores["row_id"]) == sorted(read_labelled_loans(medium)["row_id"])
    fold_aucs = [
        roc_auc_by_ranks(fold[LABEL], fold["probability"])
        for _, fold in scores.groupby("fold")
    ]
    (event,) = events("cross_validation")
    assert event["fold_roc_auc"] == pytest.approx(fold_aucs) and len(fold_aucs) == 5
    assert event["mean_roc_auc"] >= MIN_AUC


def test_cross_validation_auc_is_chance_level_on_random_labels(spark, medium):
    random_labels_df = load_table(spark, medium, "staged_loans").withColumn(
        LABEL, F.pmod(F.hash("row_id"), F.lit(2))
    )
    scores = run_cross_validation(
        random_labels_df, ForestSettings(max_depth=12, num_trees=8), folds=2
    ).toPandas()
    assert roc_auc_by_ranks(scores[LABEL], scores["probability"]) == pytest.approx(
        0.5, abs=0.04
    )


@pytest.mark.parametrize(
    "query", [queries.forest_grid_search, queries.forest_random_search]
)
def test_hyperparameter_search_flags_best_trial(spark, medium, query):
    trials = query(spark, medium).toPandas()
    assert len(trials) == 4 and set(trials["rows_validated"]) == {
        len(read_labelled_loans(medium))
    }
    mean_aucs = [sum(fold_aucs) / 3 for fold_aucs in trials["fold_roc_auc"]]
    assert trials["mean_roc_auc"].tolist() == pytest.approx(mean_aucs)
    (best_auc,) = trials.loc[trials["is_best"], "mean_roc_auc"]
    assert best_auc == trials["mean_roc_auc"].max() >= MIN_AUC


def test_hyperparameter_search_saves_best_model_refitted_on_all_loans(
    spark, small, tmp_path
):
    loans = load_table(spark, small, "staged_loans")
    trials = run_search(
        loans,
        str(tmp_path),
        grid_settings({"max_depth": [0, 3], "num_trees": [9]}),
        folds=2,
    )
    assert trials[0].fold_roc_auc == [0.5, 0.5]
    refitted_model = fit_forest(loans, trials[1].settings, weighted=True)
    assert_rows(
        score(ModelRegistry(spark, str(tmp_path)).load(), loans),
        score(refitted_model, loans),
        tolerance=0,
    )


def test_select_best_trial_prefers_smaller_forest_on_ties():
    grid = grid_settings({"max_depth": [8, 4], "num_trees": [9, 3]})
    trials = [Trial(settings, 10, [0.8]) for settings in grid]
    assert select_best_trial(trials).settings == ForestSettings(
        max_depth=4, num_trees=3
    )


def test_random_settings_are_distinct_and_reproducible():
    sampled_settings = random_settings(queries.SEARCH_SPACE, 30)
    assert len(set(sampled_settings)) == 30 and sampled_settings == random_settings(
        queries.SEARCH_SPACE, 30
    )


def test_model_versions_score_identically_after_save_and_load(spark, awkward):
    scores = queries.model_versions(spark, awkward).toPandas()
    assert (scores["probability_fitted"] == scores["probability_loaded"]).all()
    assert (scores["is_latest"] == (scores["version"] == 2)).all()
    by_version = scores.pivot(
        index="application_id", columns="version", values="probability_loaded"
    )
    assert by_version.shape == (60, 2) and (by_version[1] != by_version[2]).any()


def test_applications_are_scored_once_and_scores_correlate_with_risk_factors(
    spark, medium
):
    applications = pd.read_parquet(table_path(medium, "applications")).drop_duplicates(
        "application_id"
    )
    scores = queries.score_applications(spark, medium).toPandas()
    assert sorted(scores["application_id"]) == sorted(applications["application_id"])
    assert_valid_scores(scores)
    correlation = scores.merge(applications)[
        ["probability", "int_rate", "fico"]
    ].corr()["probability"]
    assert correlation["int_rate"] > 0.3 and correlation["fico"] < -0.3


def test_scoring_normalizes_purpose_and_treats_unseen_values_as_null(spark, small):
    model = fit_forest(
        load_table(spark, small, "staged_loans"),
        ForestSettings(num_trees=20),
        weighted=True,
    )
    purpose_rows = [("small_business",), (" SMALL_business ",), ("new",), (None,)]
    purposes_df = spark.createDataFrame(purpose_rows, ["purpose"])
    nan_measures_df = purposes_df.withColumns(dict.fromkeys(MEASURES, F.lit(math.nan)))
    scores = dict(
        score(model, nan_measures_df).select("purpose", "probability").collect()
    )
    assert (
        scores["small_business"]
        == scores[" SMALL_business "]
        != scores["new"]
        == scores[None]
    )


def test_scoring_works_in_session_with_observed_metrics(spark, small):
    loans = load_table(spark, small, "staged_loans")
    loans.observe(Observation(), F.count("*")).collect()
    assert (
        score(fit_forest(loans, TINY_FOREST, weighted=False), loans).first().probability
        is not None
    )


def test_feature_importances_sum_to_one_and_top_feature_is_numeric(spark, medium):
    importances = dict(queries.forest_feature_importances(spark, medium).collect())
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) in MEASURES


def test_forest_is_fitted_once_with_all_rows_and_trees(spark, large, monkeypatch):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        row_ids = sorted(train_df.select("row_id").toPandas()["row_id"])
        fit_calls.append(
            (estimator.getNumTrees(), estimator.getSubsamplingRate(), row_ids)
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    model = fit_forest(
        load_table(spark, large, "staged_loans"),
        ForestSettings(1, num_trees=200),
        weighted=False,
    )
    assert (
        fit_calls == [(200, 1.0, sorted(read_labelled_loans(large)["row_id"]))]
        and model.stages[-1].getNumTrees == 200
    )


def test_train_from_cleaned_csv_end_to_end(spark, medium, events):
    scores = queries.train_from_cleaned_csv(spark, medium).toPandas()
    exported_cols = ["purpose", *MEASURES, LABEL]
    cleaned_pdf = (
        run_sql(load_sql("clean_robust"), medium)
        .to_pandas()[exported_cols]
        .replace([math.inf, -math.inf], math.nan)
    )
    repaid_pdf = cleaned_pdf[cleaned_pdf[LABEL] == 0]
    assert_rows(
        scores[scores[LABEL] == 0][exported_cols].values.tolist(),
        repaid_pdf.values.tolist(),
        tolerance=0,
    )
    assert sorted(scores["row_index"]) == list(range(2 * len(repaid_pdf)))
    assert (
        scores[scores["side"] == "test"][LABEL].value_counts().tolist()
        == [math.ceil(len(repaid_pdf) * 2 / 5)] * 2
    )
    assert (
        scores.groupby(exported_cols[:-1], dropna=False)["probability"].nunique().max()
        == 1
    )
    assert_valid_scores(scores)
    assert (
        compute_test_auc(scores) >= MIN_AUC
        and events("cleaned_csv_exported")[0]["line_breaks"] == 0
    )


def test_scores_are_independent_of_cleaned_csv_file_count(spark, awkward, tmp_path):
    loans = load_table(spark, awkward, "loans").replace(
        "misc.", "two\r\nlines", "purpose"
    )

    def train_and_score(num_files):
        csv_path = str(tmp_path / f"{num_files} files")
        registry_path = str(tmp_path / "models")
        read_options = {
            "file_format": "csv",
            "dialect": export_cleaned_csv(loans, csv_path, num_files),
        }
        return run_training_balanced_first(
            spark, csv_path, registry_path, TINY_FOREST, stratify=True, **read_options
        ).scores

    scores = train_and_score(1)
    assert_rows(scores, train_and_score(3), tolerance=0)
    assert {"two\r\nlines", "nan"} <= set(scores.toPandas()["purpose"])


def test_encodings_are_fitted_on_train_split_and_saved_with_model(spark, medium):
    scores = queries.train_score_broker_encoded(spark, medium).toPandas()
    applications = pd.read_parquet(table_path(medium, "applications")).drop_duplicates(
        "application_id"
    )
    input_pdf = pd.concat(
        [
            read_labelled_loans(medium)
            .rename(columns={"row_id": "record_id"})
            .assign(source="loan"),
            applications.rename(columns={"application_id": "record_id"}).assign(
                source="application"
            ),
        ]
    )
    joined_pdf = input_pdf.merge(scores.drop(columns=LABEL), validate="1:1")
    joined_pdf["purpose"] = joined_pdf["purpose"].str.lower().str.strip(" ")
    assert len(joined_pdf) == len(input_pdf) == len(scores)

    train_pdf = joined_pdf[joined_pdf["side"] == "train"]
    prior = train_pdf[LABEL].mean()
    labels_by_broker = train_pdf.groupby("broker_id")[LABEL]
    smoothed_rates = joined_pdf["broker_id"].map(
        (labels_by_broker.sum() + 20 * prior) / (labels_by_broker.size() + 20)
    )
    assert smoothed_rates[joined_pdf["broker_id"].notna()].isna().any()
    assert joined_pdf["broker_rate"].tolist() == pytest.approx(
        smoothed_rates.fillna(prior).tolist()
    )
    is_frequent = (
        joined_pdf["purpose"].map(train_pdf["purpose"].value_counts(normalize=True))
        >= 0.01
    )
    assert joined_pdf["purpose_group"].equals(
        joined_pdf["purpose"].where(is_frequent | joined_pdf["purpose"].isna(), "other")
    )
    assert_valid_scores(scores)
    assert compute_test_auc(scores) >= 0.72


def test_categorical_columns_support_one_hot_and_target_encoding(
    spark, awkward, tmp_path
):
    loans = load_table(spark, awkward, "staged_loans").withColumn(
        "blank", F.lit(None).cast("string")
    )
    categorical_features = [
        CategoricalFeature("broker_id", INDICATORS),
        CategoricalFeature("purpose", RATE, 0.1, 0),
        CategoricalFeature("blank", INDICATORS),
    ]
    with pytest.raises(ValueError, match="over 3 purposes"):
        fit_forest(
            loans, TINY_FOREST, weighted=True, features=FeatureConfig(max_purposes=3)
        )
    model = fit_forest(
        loans,
        TINY_FOREST,
        weighted=True,
        features=FeatureConfig(MEASURES, categorical_features, max_purposes=3),
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save(model)
    assert_rows(
        *[
            score(pipeline, loans).select("row_id", "probability")
            for pipeline in (model, registry.load())
        ],
        0,
    )
    importances = feature_importances(model)
    assert list(importances) == [
        *MEASURES,
        "broker_indicators",
        "purpose_rate",
        "blank_indicators",
    ]
    assert sum(importances.values()) == pytest.approx(1)


def test_retraining_evaluates_both_versions_out_of_time_and_promotes_best(
    spark, medium
):
    scores = queries.retrain_and_promote(spark, medium).toPandas()
    latest_loans = run_sql(load_sql("dedup_latest_by_id"), medium).to_pandas(
        date_as_object=False
    )
    issue_years = (
        latest_loans[latest_loans[LABEL].isin([0, 1])]
        .set_index("id")["issued_on"]
        .dt.year
    )
    for version, version_scores in scores.groupby("version"):
        assert sorted(version_scores["id"]) == sorted(
            issue_years.index[issue_years >= 2025]
        )
        assert set(version_scores["train_rows"]) == {
            (issue_years < 2023 + version).sum()
        }
        assert version_scores["roc_auc"].unique() == pytest.approx(
            [roc_auc_by_ranks(version_scores[LABEL], version_scores["probability"])]
        )
    old, new = scores.groupby("version").first().itertuples()
    assert (old.is_current, new.is_current) == (
        new.roc_auc <= old.roc_auc,
        new.roc_auc > old.roc_auc,
    )
    assert new.roc_auc >= MIN_AUC
