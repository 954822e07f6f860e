"""Test helpers for comparing results and inspecting Spark plans and metrics."""

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        is_close = math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(left) and math.isnan(right))
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. NaNs compare equal."""
    actual_rows, expected_rows = (
        sorted(
            (
                to_tuples(data.toArrow())
                if isinstance(data, DataFrame)
                else map(tuple, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as running ``sql`` in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(to_tuples(actual), to_tuples(expected))


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _walk_plan(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan(child)


def _capture_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> Iterator[dict]:
    context, jvm = spark._jsc.sc(), spark._jvm
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "plans",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return map(json.loads, (log_dir / "plans").read_bytes().splitlines())


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run ``action`` and return each task's metrics from the Spark event log."""
    return [
        event["Task Metrics"]
        for event in _capture_events(spark, action, log_dir)
        if "Task Metrics" in event
    ]


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle records and bytes written."""
    write_metrics = [
        task["Shuffle Write Metrics"]
        for task in collect_task_metrics(spark, action, log_dir)
    ]
    return tuple(
        sum(task[f"Shuffle {unit} Written"] for task in write_metrics)
        for unit in ("Records", "Bytes")
    )


def collect_plan_nodes(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run ``action`` and return all executed plan nodes from the event log, including pre-checkpoint plans."""
    events = _capture_events(spark, action, log_dir)
    final_plans = {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }
    return [node for plan in final_plans.values() for node in _walk_plan(plan)]


def find_bottlenecks(nodes: Iterable[dict]) -> list[str]:
    """Find cross joins and single-partition shuffles.

    Global aggregates and limits are excluded because they shuffle only a few rows per task.
    """
    bottlenecks = []
    for node in nodes:
        if "Exchange SinglePartition" in node["simpleString"]:
            sources = (
                descendant["simpleString"]
                for descendant in _walk_plan(node["children"][0])
            )
            source = next(
                text for text in sources if not text.startswith("WholeStageCodegen")
            )
            if not re.match(r"LocalLimit|\w+Aggregate\(keys?=\[\]", source):
                bottlenecks.append(source)
        elif re.search("Cartesian|NestedLoop", node["nodeName"]):
            bottlenecks.append(node["simpleString"])
    return bottlenecks


def largest_partition_share(rows: DataFrame) -> float:
    partition_sizes = rows.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def roc_auc_by_ranks(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = probabilities.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))
