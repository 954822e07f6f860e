"""Structured logging: one JSON object per record, on the ``tabrisk`` logger."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row

logger = logging.getLogger("tabrisk")


def log_event(event: str, level: int = logging.INFO, **fields: object) -> None:
    """Log ``event`` and its fields as one line of JSON."""
    logger.log(
        level,
        "%s",
        json.dumps({"event": event, **fields}, default=str, ensure_ascii=False),
    )


def log_table(event: str, report_df: DataFrame) -> list[Row]:
    """Collect a report to the driver, then log and return its rows. Use only for reports of bounded size."""
    rows = report_df.collect()
    log_event(event, rows=[row.asDict() for row in rows])
    return rows


@contextmanager
def log_stage(stage: str, **fields: object) -> Iterator[None]:
    """Log the start of a pipeline stage, then its completion or failure with the elapsed time."""
    log_event("stage_started", stage=stage, **fields)
    start_time = time.perf_counter()
    try:
        yield
    except Exception:
        log_event(
            "stage_failed",
            logging.ERROR,
            stage=stage,
            seconds=time.perf_counter() - start_time,
        )
        raise
    log_event("stage_finished", stage=stage, seconds=time.perf_counter() - start_time)
