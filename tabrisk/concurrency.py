"""Run independent Spark actions concurrently to improve core utilisation."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")

_MAX_CONCURRENCY = 16
_TASKS_PER_CORE = 6


def estimate_concurrency(spark: SparkSession, tasks_per_action: int = 1) -> int:
    """Estimate the number of concurrent actions needed to keep all cores busy."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(cores * _TASKS_PER_CORE / tasks_per_action), cores, _MAX_CONCURRENCY
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Map ``action`` over ``items`` in a thread pool, preserving result order. Cancel pending items on failure."""

    def run_with_session(item: Item) -> Result:
        # MLlib looks up the active session, which is thread-local.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action(item)

    pool = ThreadPoolExecutor(max_workers or estimate_concurrency(spark))
    try:
        # Each call gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_session), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
