"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabrisk.folders import Folder, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Without that setting a session on one machine gets a temporary folder, which lasts until the program
    ends. A cluster gets an error, because its executors could not see such a folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabrisk-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if active_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _unique_name(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex}"


def new_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(shared_folder(spark), _unique_name(name))


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving its partitions."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path like ``new_folder_path``, and delete it recursively when the context exits."""
    workspace = Folder(spark, shared_folder(spark))
    dir_name = _unique_name(name)
    try:
        yield join_path(workspace.path, dir_name)
    finally:
        workspace.remove(dir_name)


@contextmanager
def stage_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table for the duration of the context.

    Useful for a wide result that is read several times: each read benefits from column pruning and
    partition pruning on ``partition_by``, and a row count scans no columns.
    """
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    with scratch_folder(rows.sparkSession, "staged") as path:
        output_df.write.parquet(path, partitionBy=list(partition_by))
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
