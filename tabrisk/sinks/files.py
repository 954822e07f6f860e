"""File writers for DataFrames."""

import logging
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tabrisk.events import log_event
from tabrisk.folders import Folder, require_path
from tabrisk.formats import require_format, get_write_options
from tabrisk.workspace import stage_as_parquet

_COMPLETION_MARKER = "_FINISHED"


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{parts.path.rstrip('/')}/"


def _check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``, since an overwrite would delete the input before it is read."""
    target = Folder(df.sparkSession, path)
    if not target.exists():
        return
    target_uri = _normalize_uri(target.uri())
    if any(_normalize_uri(file).startswith(target_uri) for file in df.inputFiles()):
        raise ValueError(
            f"{path} holds input of the result that would replace it; use a VersionedTable"
        )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    append: bool = False,
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> None:
    """Write ``df`` to ``path`` in overwrite or append mode. Each CSV file includes a header.

    By default each task writes its own file. ``files`` sets the file count by repartitioning, which keeps
    upstream stages parallel even for a single file. Otherwise, ``partition_by`` rebalances the rows first,
    so small partitions produce one file and large ones are split across tasks.
    """
    options = get_write_options(file_format)
    if not append:
        _check_not_overwriting_input(df, path)
    if files is not None:
        df = df.repartition(files)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.save(
        require_path(path),
        file_format,
        "append" if append else "overwrite",
        list(partition_by),
        partitionOverwriteMode="static",
        **options,
    )


def write_unless_empty(
    df: DataFrame, path: str, file_format: str = "parquet", *, files: int | None = None
) -> int:
    """Overwrite ``path`` with ``df``, or log a warning and skip the write if it is empty. Return the row count.

    The result is staged first, so it is computed once and fully materialized before the target is modified.
    """
    require_path(path)
    require_format(file_format)
    with stage_as_parquet(df) as staged_df:
        row_count = staged_df.count()
        if row_count:
            write_files(staged_df, path, file_format, files=files)
        else:
            log_event("empty_result_skipped", logging.WARNING, path=path)
    return row_count


def write_once(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> bool:
    """Write ``build_df()`` as Parquet unless a previous run completed the write. Return True if this call wrote it.

    A completion marker is created after a successful write. Output without it is treated as partial and overwritten.
    """
    folder = Folder(spark, path)
    if folder.contains(_COMPLETION_MARKER):
        log_event("finished_output_kept", path=path)
        return False
    write_files(build_df(), path)
    folder.mark(_COMPLETION_MARKER)
    return True
