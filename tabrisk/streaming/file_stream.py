"""Shared setup for streaming jobs: file source, checkpointing and an on-disk state store."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabrisk.folders import require_path
from tabrisk.session import temporary_settings
from tabrisk.sinks.versions import VersionedTable

# State grows with the feed, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark ignores files over a week older than the newest, which can skip late-arriving files.
_MAX_FILE_AGE = "36500d"
_SUMMARY_VERSIONS_TO_RETAIN = 20


@dataclass(frozen=True)
class FileStream:
    """Input, output, checkpoint and trigger settings for a file-based streaming job.

    Without an ``interval``, such as "1 minute", the job processes the available files and stops.
    Restarting with the same ``progress_path`` resumes from the checkpoint with no data loss or duplicates.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    spark: SparkSession
    input_path: str
    output_path: str
    progress_path: str
    files_per_batch: int = 1_000
    interval: str | None = None
    state_partitions: int | None = None

    def read(
        self,
        schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read files arriving in the input directory as a streaming DataFrame."""
        source_options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }
        reader = self.spark.readStream.options(**source_options, **(options or {}))
        return reader.load(require_path(self.input_path), file_format, schema)

    def append(self, df: DataFrame) -> StreamingQuery:
        """Start a query that appends ``df`` to the output directory as Parquet."""
        return self._start(
            df.writeStream.format("parquet").option(
                "path", require_path(self.output_path)
            )
        )

    def keep_up_to_date(self, summary_df: DataFrame) -> StreamingQuery:
        """Start a query that publishes the full aggregate to the output ``VersionedTable`` after each batch."""
        table = VersionedTable(self.spark, self.output_path)

        def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
            table.replace(batch_df)
            table.retire_own_versions(keep=_SUMMARY_VERSIONS_TO_RETAIN)

        return self._start(
            summary_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session config at startup, so a temporary override is enough.
        with temporary_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=require_path(self.progress_path)
            )
