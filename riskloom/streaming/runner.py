"""Shared infrastructure for streaming jobs: stream sources, checkpoints, state store settings and triggers."""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.session import fixed_partitions, session_settings
from riskloom.sources.storage import (
    Location,
    Workspace,
    is_complete,
    is_folder,
    write_complete,
)
from riskloom.sources.warehouse import Source, Warehouse

# Rows can arrive months late and must not be dropped, so jobs have no watermark and state is never evicted.
# RocksDB keeps that state off-heap. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# A query copies the session config on startup, so startup must be serialized across threads.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Files present at startup are split into ``batches`` micro-batches of at most ``max_files`` files. With an
    interval such as ``every="1 minute"``, the job keeps running and reads up to ``max_files`` new files per trigger.
    Without an interval, it stops after processing all available files.
    """

    batches: int = 3
    max_files: int = 1_000
    every: str | None = None

    def files_per_batch(self, waiting: int) -> int:
        """Return the maximum number of files per micro-batch, given an initial backlog of ``waiting`` files."""
        return (
            self.max_files
            if self.every
            else min(max(math.ceil(waiting / self.batches), 1), self.max_files)
        )


CATCH_UP_TRIGGER = Pace()


class StreamJob:
    """A streaming job with its checkpoint and tables in ``<output>/<name>``. Reruns resume from the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Location | None,
        name: str,
        pace: Pace,
    ):
        self.spark, self.pace = spark, pace
        self.warehouse = Warehouse(spark, source)
        self.folder = f"{self.warehouse.output_folder(output)}/{name}"

    def reader(self, waiting: DataFrame) -> DataStreamReader:
        """Return a rate-limited stream reader for a directory whose current contents are ``waiting``."""
        files_per_trigger = self.pace.files_per_batch(len(waiting.inputFiles()))
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_trigger, maxFileAge=MAX_FILE_AGE
        )

    def read(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Read a table as a stream. A directory is monitored for new files; a single file or DataFrame is replayed."""
        df = self.warehouse.table(table).select(*columns)
        path = self._watched_folder(table) or self._split_into_files(df, table)
        backlog_df = self.spark.read.schema(df.schema).parquet(path)
        return self.reader(backlog_df).schema(df.schema).parquet(path).select(*columns)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        state_partitions: int | None = None,
    ) -> None:
        """Run the query, calling ``process_batch`` with each micro-batch and its ID.

        A batch ID may be replayed after a restart. Temporary data is cleaned up when each batch ends.
        """

        def process_in_workspace(batch_df: DataFrame, batch_id: int) -> None:
            with Workspace(self.spark):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_in_workspace)
            .trigger(**trigger)
        )
        with _START_LOCK, session_settings(
            self.spark, self._state_settings(state_partitions)
        ):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _state_settings(self, num_partitions: int | None) -> dict[str, str]:
        defaults = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        return defaults | {
            "spark.sql.shuffle.partitions": str(
                num_partitions or fixed_partitions(self.spark)
            )
        }

    def _watched_folder(self, table: str) -> str | None:
        path = self.warehouse.path_of(table)
        return path if path and is_folder(self.spark, path) else None

    def _split_into_files(self, df: DataFrame, table: str) -> str:
        """Write replay files once per output. The checkpoint tracks file names, so new names would be reprocessed."""
        path = f"{self.folder}/replay/{table}"
        num_rows = df.count()
        if not is_complete(self.spark, path):
            write_complete(
                df, path, maxRecordsPerFile=math.ceil(num_rows / self.pace.batches)
            )
        elif self.spark.read.parquet(path).count() != num_rows:
            raise ValueError(
                f"{table} has changed since {self.folder} replayed it. "
                "Deliver new rows as further files in a folder, or start again with another output."
            )
        return path
