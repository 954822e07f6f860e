"""End-to-end tests for every CLI subcommand."""

import pytest
from pyspark.sql import functions as F

from tabrisk.cli import data_jobs, main, model_jobs, stream_jobs
from tabrisk.models.forest import input_names
from tabrisk.models.registry import ModelRegistry
from tabrisk.queries.cleaning import clean_robust, dedup_latest_by_id
from tabrisk.queries.common import restore_deliveries
from tabrisk.queries.risk import default_rate_by_purpose
from tabrisk.schemas import LOAN_FIELDS
from tabrisk.sinks.buckets import BucketedTable
from tabrisk.sinks.files import write_files
from tabrisk.sinks.monthly import MONTH_COLUMNS, read_by_month
from tabrisk.sinks.versions import VersionedTable
from tabrisk.sources.files import LayoutError, read_written_files
from tabrisk.sources.tables import load_table, table_path
from tests.support import assert_rows, list_data_files


def run(*arguments):
    main([str(argument) for argument in arguments])


def test_semicolon_delimited_csv_requires_separator_option(spark, tmp_path):
    # Synthetic loan record.
    (tmp_path / "in.csv").write_bytes(
        f'{";".join(LOAN_FIELDS)}\n1;"café\nbar";200;11;12%;5;720;10;1'.encode(
            "latin-1"
        )
    )
    dialect_args = [
        "--separator",
        ";",
        "--multi-line",
        "--csv-option",
        "encoding=ISO-8859-1",
    ]
    run("loan-etl", tmp_path / "in.csv", tmp_path / "out", *dialect_args)
    for command in ("loan-etl", "basic-risk"):
        with pytest.raises(LayoutError, match="9 fields"):
            run(command, tmp_path / "in.csv", tmp_path / "out")
    assert_rows(
        read_written_files(spark, str(tmp_path / "out" / "result_2")),
        [("café\nbar", 1.0, 1, 1)],
    )


def test_export_train_retrain_and_rollback(spark, small, tmp_path):
    loans_path = table_path(small, "loans")
    models_dir = tmp_path / "models"
    run("export-cleaned", loans_path, tmp_path / "csv", "--files", 1)
    balancing_args = ["--balancing", "oversample-first", "--stratify"]
    run(
        "train",
        tmp_path / "csv",
        models_dir,
        "--format",
        "csv",
        *balancing_args,
        "--trees",
        1,
        "--depth",
        0,
    )
    run("retrain", loans_path, models_dir, "--train-before", "2025-01-01", "--trees", 5)
    assert ModelRegistry(spark, str(models_dir)).current() == 2
    run("promote", models_dir, 1)
    assert ModelRegistry(spark, str(models_dir)).current() == 1


def test_incremental_loads_update_monthly_and_latest_tables(spark, small, tmp_path):
    loans_path = table_path(small, "loans")
    history_path = str(tmp_path / "history")
    write_files(
        load_table(spark, small, "loans").filter("year(issued_on) = 2023"), history_path
    )
    for input_path, options in [(history_path, []), (loans_path, ["--add"])]:
        run("store-by-month", input_path, tmp_path / "months", *options)
        run("merge-latest", input_path, tmp_path / "latest")
    monthly_df = read_by_month(spark, str(tmp_path / "months"))
    assert_rows(monthly_df.drop(*MONTH_COLUMNS), clean_robust(spark, small))
    latest_df = BucketedTable(spark, str(tmp_path / "latest")).read()
    assert_rows(latest_df.drop("merge_action"), dedup_latest_by_id(spark, small))


def test_jobs_support_custom_schema_with_extra_columns(spark, small, tmp_path):
    def load_with_extra_column(table):
        return load_table(spark, small, table).withColumn(
            "revol.bal", F.col("revol_util") * 100
        )

    loans = load_with_extra_column("staged_loans").drop("row_id")
    applications = load_with_extra_column("applications")
    write_files(loans, str(tmp_path / "loans"), "csv")
    write_files(applications, str(tmp_path / "queue"))
    schema_args = ["--schema", loans.schema.toDDL()]
    models_dir = tmp_path / "models"

    run("loan-etl", tmp_path / "loans", tmp_path / "out", *schema_args)
    assert (
        "revol.bal"
        in read_written_files(spark, str(tmp_path / "out" / "result_1")).columns
    )
    feature_args = [
        "--measures",
        "fico",
        "revol.bal",
        "--categories",
        "broker_id:rate:0:5",
        "--trees",
        3,
    ]
    run(
        "csv-to-model",
        tmp_path / "loans",
        tmp_path / "staged",
        models_dir,
        *schema_args,
        *feature_args,
    )
    run("train", tmp_path / "staged", models_dir, "--balancing", "smote", *feature_args)
    assert input_names(ModelRegistry(spark, str(models_dir)).load()) == [
        "broker_id",
        "purpose",
        "fico",
        "revol.bal",
    ]
    run(
        "score",
        tmp_path / "queue",
        models_dir,
        tmp_path / "scores",
        "--schema",
        applications.schema.toDDL(),
    )
    assert (
        read_written_files(spark, str(tmp_path / "scores"))
        .select("probability")
        .distinct()
        .count()
        > 1
    )


def test_model_jobs(spark, small, tmp_path):
    staged_path = table_path(small, "staged_loans")
    models_dir = tmp_path / "models"
    run("train", staged_path, models_dir, "--trees", 3, "--balancing", "oversample")
    run(
        "csv-to-model",
        restore_deliveries(spark, small),
        tmp_path / "staged",
        models_dir,
        "--trees",
        3,
    )
    run(
        "tune",
        staged_path,
        models_dir,
        "--depths",
        2,
        3,
        "--trees",
        2,
        3,
        "--trials",
        2,
        "--folds",
        2,
    )
    assert ModelRegistry(spark, str(models_dir)).latest() == 3

    write_files(load_table(spark, small, "applications"), str(tmp_path / "queue"))
    run("score", tmp_path / "queue", models_dir, tmp_path / "batch", "--version", 2)
    run(
        "stream-scores",
        tmp_path / "queue",
        models_dir,
        tmp_path / "live",
        tmp_path / "progress",
        "--version",
        2,
    )
    assert_rows(
        read_written_files(spark, str(tmp_path / "batch")),
        read_written_files(spark, str(tmp_path / "live")),
    )


def test_model_selection_jobs(spark, small, tmp_path, events):
    staged_path = table_path(small, "staged_loans")
    run("compare-balancing", staged_path, "--trees", 2, "--depth", 2)
    assert len(events("balancing_methods")[0]["rows"]) == 4
    run(
        "train",
        staged_path,
        tmp_path / "models",
        "--trees",
        2,
        "--depth",
        2,
        "--balancing",
        "oversample-first",
    )
    assert events("class_sizes")
    run("export-training", staged_path, tmp_path, "--test-share", 0.1)
    assert {
        file.parent.name for file in list_data_files(tmp_path / "training_data")
    } == {"train", "test"}


def test_every_subcommand_has_help(capsys):
    for command in [*data_jobs.commands, *model_jobs.commands, *stream_jobs.commands]:
        with pytest.raises(SystemExit, match="0"):
            run(command.name, "--help")
        assert command.summary.split()[0] in capsys.readouterr().out


def test_regression_jobs(spark, small, tmp_path):
    run("regress", table_path(small, "appraisals"), tmp_path / "models")
    run(
        "predict",
        table_path(small, "appraisals"),
        tmp_path / "models",
        tmp_path / "values",
    )
    assert (
        read_written_files(spark, str(tmp_path / "values"))
        .filter("prediction > 0")
        .count()
        > 0
    )


def test_stream_job(spark, small, tmp_path):
    write_files(load_table(spark, small, "loans"), str(tmp_path / "in"), files=2)
    run(
        "stream",
        *(tmp_path / name for name in ("in", "out", "progress")),
        "--job",
        "default-rates",
    )
    assert_rows(
        VersionedTable(spark, str(tmp_path / "out")).read(),
        default_rate_by_purpose(spark, small),
    )
