"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import itertools
import math
import os

import pytest

from tabrisk.models.forest import ForestSettings, fit_forest
from tabrisk.models.registry import ModelRegistry
from tabrisk.operators.cleaning import clean_loans
from tabrisk.plans.scoring import run_scoring
from tabrisk.queries import streams
from tabrisk.queries.training import BROKER_FEATURES, score_applications
from tabrisk.schemas import LOAN_FIELDS
from tabrisk.session import temporary_settings
from tabrisk.sinks.files import write_files
from tabrisk.sinks.versions import VersionedTable
from tabrisk.sources.files import read_written_files
from tabrisk.sources.tables import load_table
from tabrisk.streaming.file_stream import FileStream
from tabrisk.streaming.jobs import (
    start_cleaning,
    start_default_rates,
    start_feed_monitor,
    start_risk_features,
    start_scoring,
)
from tabrisk.streaming.repeats import row_digest
from tabrisk.streaming.replay import replay
from tests.support import assert_rows, list_data_files


@pytest.fixture
def loans(spark, awkward):
    return load_table(spark, awkward, "loans")


@pytest.fixture
def stream(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "out", "progress")]
    return FileStream(spark, *paths, state_partitions=2)


def delete_last_commit(tmp_path):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(file.name) for file in (tmp_path / "progress" / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (tmp_path / "progress" / "commits" / name).unlink()


def test_replay_splits_single_row_group_into_multiple_batches(spark, loans):
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert VersionedTable(spark, replay(loans, start_feed_monitor)).latest() >= 3


def test_scoring_with_encoded_categories_recovers_from_crash(
    spark, awkward, stream, tmp_path
):
    train_df, applications = (
        load_table(spark, awkward, name) for name in ("staged_loans", "applications")
    )
    registry_path = str(tmp_path / "models")
    settings = ForestSettings(num_trees=5)
    ModelRegistry(spark, registry_path).save(
        fit_forest(train_df, settings, weighted=True, features=BROKER_FEATURES)
    )
    for batch_df in (applications.filter("fico >= 700"), applications):
        write_files(batch_df, stream.input_path, append=True)
        start_scoring(stream, registry_path).awaitTermination()
        delete_last_commit(tmp_path)
    assert_rows(
        read_written_files(spark, stream.output_path),
        run_scoring(applications, registry_path, str(tmp_path / "batch")),
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_every_query_reads_records_before_and_after_restart(spark, small, events, name):
    getattr(streams, name)(spark, small)
    rows_before, rows_after = (
        sum(run["rows_by_batch"]) for run in events("replay_stopped")
    )
    assert min(rows_before, rows_after) > (rows_before + rows_after) / 5


def test_interval_trigger_keeps_running_and_preserves_session_conf(
    spark, loans, stream
):
    original_conf = spark.conf.getAll
    write_files(loans.filter("fico >= 700"), stream.input_path)
    query = start_cleaning(
        FileStream(**{**vars(stream), "interval": "100 milliseconds"})
    )
    try:
        query.processAllAvailable()
        write_files(loans, stream.input_path, append=True)
        query.processAllAvailable()
        (state,) = query.lastProgress.stateOperators
        assert state.numShufflePartitions == 2 and any(
            "rocksdb" in name for name in state.customMetrics
        )
    finally:
        query.stop()
    assert_rows(read_written_files(spark, stream.output_path), clean_loans(loans))
    assert spark.conf.getAll == original_conf


def test_streaming_scores_match_batch_for_same_model_version(spark, awkward, tmp_path):
    train_df, applications = (
        load_table(spark, awkward, name) for name in ("staged_loans", "applications")
    )
    registry_path = str(tmp_path / "models")
    for weighted in (True, False):
        ModelRegistry(spark, registry_path).save(
            fit_forest(train_df, ForestSettings(num_trees=5), weighted=weighted)
        )
    streamed_df = read_written_files(
        spark,
        replay(
            applications, lambda stream: start_scoring(stream, registry_path, version=1)
        ),
    )
    assert_rows(
        streamed_df,
        run_scoring(applications, registry_path, str(tmp_path / "batch"), version=1),
        tolerance=0,
    )


def test_streaming_and_batch_scoring_queries_match(spark, small):
    assert_rows(
        streams.stream_score_applications(spark, small),
        score_applications(spark, small),
        tolerance=0,
    )


def test_file_with_old_modification_time_is_not_skipped(spark, loans, stream, tmp_path):
    write_files(loans.filter("fico >= 700"), stream.input_path)
    start_cleaning(stream).awaitTermination()
    write_files(loans, str(tmp_path / "late"))
    for file in list_data_files(tmp_path / "late"):
        os.utime(file, (10**9, 10**9))
        file.rename(tmp_path / "in" / file.name)
    start_cleaning(stream).awaitTermination()
    assert_rows(read_written_files(spark, stream.output_path), clean_loans(loans))


def test_digests_match_iff_rows_are_equal(spark):
    strings = [None, "", ",", "0:", "1:,", "a", "a,1:b", "b"]
    numbers = [None, 0.0, -0.0, 1.0, math.nan, -math.nan]
    combinations = list(itertools.product(strings, strings, numbers, numbers))
    df = spark.createDataFrame(combinations, "a string, b string, x double, y double")
    hashed_df = df.withColumn("digest", row_digest(df.schema))
    assert (
        hashed_df.distinct().count()
        == hashed_df.select("digest").distinct().count()
        == 8 * 8 * 4 * 4
    )


def test_raw_rate_with_percent_sign_anywhere_is_parsed_as_percentage(
    spark, stream, tmp_path
):
    # These loans are synthetic test data.
    expected_rates = {"12%": 0.12, "0.12": 0.12, "%12": 0.12, "12%%": 0.12, "%": None}
    (tmp_path / "in").mkdir()
    lines = [
        ",".join(LOAN_FIELDS),
        *[f"{rate},Educational,200,11,{rate},5,720,10,0" for rate in expected_rates],
    ]
    (tmp_path / "in" / "loans.csv").write_text("\n".join(lines))
    start_risk_features(stream).awaitTermination()
    assert_rows(
        read_written_files(spark, stream.output_path).select("id", "int_rate"),
        expected_rates.items(),
    )
