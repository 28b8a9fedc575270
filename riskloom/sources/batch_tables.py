"""Parquet tables with incremental, exactly-once batch writes that never rewrite existing data.

Each batch is a ``batch=<number>`` directory that is committed once Spark writes its ``_SUCCESS`` marker. Partial
writes are therefore invisible to readers, and a retry reuses the same directory. Concurrent writers are not supported.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.operators.joins import filter_by_keys
from riskloom.sources.storage import (
    SUCCESS_MARKER,
    is_complete,
    matching_paths,
    stored_bytes,
    write_complete,
)

COMPACT_AFTER_BATCHES = 24


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        marker_paths = matching_paths(
            self.spark, f"{self.path}/batch=*/{SUCCESS_MARKER}"
        )
        return sorted(
            int(marker_path.split("/")[-2].removeprefix("batch="))
            for marker_path in marker_paths
        )

    def folder(self, batch: int) -> str:
        """Return the path of a batch's partition directory."""
        return f"{self.path}/batch={batch}"

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write a batch unless it is already committed.

        A replayed batch is still evaluated, because a stateful stream only saves state for rows that are consumed.
        """
        batch_dir = self.folder(batch)
        if is_complete(self.spark, batch_dir):
            rows.write.format("noop").mode("append").save()
        else:
            write_complete(rows, batch_dir)

    def size(self, batches: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(stored_bytes(self.spark, self.folder(batch)) for batch in batches)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        reader = self.spark.read.schema(schema)
        if not batches:
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(*map(self.folder, batches))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")


class UpsertTable:
    """A merge-on-read table that returns the latest row for each key.

    An upsert writes only the changed rows, and reads merge them with the latest snapshot. A changed row that
    fails the SQL predicate ``live`` is a tombstone for its key. Every ``COMPACT_AFTER_BATCHES`` upserts, the changes
    are compacted into a new snapshot if they are at least as large as the previous one. Snapshots therefore never use
    more than twice the storage of the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        live: str = "true",
    ):
        self.key, self.live = list(key), live
        self.snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self.changes = AppendTable(spark, f"{path}/changes", schema)

    def next_batch(self) -> int:
        """Return the batch ID that follows the highest committed one."""
        return max([-1, *self.snapshots.batches(), *self.changes.batches()]) + 1

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a new snapshot."""
        self.snapshots.append(rows, self.next_batch())

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert a batch unless it was already applied. ``rows`` must have at most one row per key."""
        self.changes.append(rows, batch)
        snapshot_ids, change_ids = self._current()
        if len(change_ids) % COMPACT_AFTER_BATCHES == 0 and self.changes.size(
            change_ids
        ) >= self.snapshots.size(snapshot_ids):
            self.compact()

    def compact(self) -> None:
        """Compact the pending changes into a new snapshot."""
        _, change_ids = self._current()
        if change_ids:
            self.snapshots.append(self.read(), change_ids[-1])

    def superseded(self) -> list[str]:
        """Return the directories that are safe to delete because neither reads nor batch replays need them."""
        *expired_ids, oldest_retained_id = self.snapshots.batches()[:-1] or [-1]
        compacted_ids = [
            batch for batch in self.changes.batches() if batch <= oldest_retained_id
        ]
        return [
            *map(self.snapshots.folder, expired_ids),
            *map(self.changes.folder, compacted_ids),
        ]

    def read(
        self, only: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``. Later upserts do not affect the result.

        ``only`` is a materialized DataFrame of key column values to filter by.
        """
        snapshot_ids, change_ids = self._current(before)
        dfs = [
            self.snapshots.read_batches(snapshot_ids),
            self.changes.read_batches(change_ids),
        ]
        if only is not None:
            dfs = [
                filter_by_keys(df, only) if batches else df
                for df, batches in zip(dfs, (snapshot_ids, change_ids))
            ]
        merged = self._apply(*dfs) if change_ids else dfs[0]
        return merged.filter(self.live).selectExpr(*self.changes.schema.names)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(self.key).orderBy(desc("batch"))
        return (
            snapshot.unionByName(changes)
            .withColumn("age", row_number().over(dedup_window))
            .filter("age = 1")
        )

    def _current(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes written after it."""
        snapshot_ids = [batch for batch in self.snapshots.batches() if batch < before][
            -1:
        ]
        return snapshot_ids, [
            batch
            for batch in self.changes.batches()
            if max(snapshot_ids, default=-1) < batch < before
        ]
