"""Backfill by replaying historical data through a streaming job."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabrisk.events import log_event
from tabrisk.folders import Folder, join_path
from tabrisk.operators.bounded import ensure_min_partitions
from tabrisk.streaming.file_stream import FileStream
from tabrisk.workspace import new_folder_path, scratch_folder

_ROW_GROUP_BYTES = 4 * 2**20


def _write_splittable_parquet(rows: DataFrame, path: str) -> None:
    """Write Parquet with small row groups so that a batch with few files still uses all cores."""
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)


def replay(
    history: DataFrame,
    start_job: Callable[[FileStream], StreamingQuery],
    write: Callable[[DataFrame, str], None] = _write_splittable_parquet,
    num_batches: int = 3,
    batches_per_run: int = 2,
    state_partitions: int | None = None,
) -> str:
    """Replay ``history`` through a job in about ``num_batches`` micro-batches and return its output path.

    ``write`` stages the history as files, which are then moved to the job's input directory in chunks.
    The job processes each chunk, stops, and resumes from its checkpoint for the next one.
    ``state_partitions`` defaults to the session's shuffle partitions.
    """
    spark = history.sparkSession
    with scratch_folder(spark, "history") as temp_dir:
        staging_dir = Folder(spark, join_path(temp_dir, "waiting"))
        input_dir = Folder(spark, join_path(temp_dir, "inbox"))
        write(ensure_min_partitions(history, at_least=num_batches), staging_dir.path)
        input_dir.create()

        files = staging_dir.names()
        stream = FileStream(
            spark,
            input_dir.path,
            new_folder_path(spark, "replay-output"),
            new_folder_path(spark, "replay-progress"),
            files_per_batch=math.ceil(len(files) / num_batches),
            state_partitions=state_partitions,
        )
        files_per_run = math.ceil(len(files) * batches_per_run / num_batches)
        for offset in range(0, len(files), files_per_run):
            for name in files[offset : offset + files_per_run]:
                staging_dir.move(name, input_dir)
            query = start_job(stream)
            query.awaitTermination()
            log_event(
                "replay_stopped",
                rows_by_batch=[
                    progress.numInputRows for progress in query.recentProgress
                ],
            )
    return stream.output_path
