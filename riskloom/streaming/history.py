"""State tables for streaming jobs, partitioned so that each micro-batch reads only the history it needs.

Rows are stored by event ``day`` rather than arrival time. The cost of a batch is therefore independent of the age of
the stream, and a row that arrives months late adds only a few days to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.functions.clock import DAY, to_micros
from riskloom.functions.exact import zero_if_null, integer_divide
from riskloom.session import partitions_for
from riskloom.sources.batch_tables import AppendTable
from riskloom.sources.storage import exists, materialize_temp

DAYS_PER_PARTITION = 7
# AQE sizes tasks by shuffle bytes, but narrow rows need many times that much memory during a sort.
ROWS_PER_TASK = 500_000

_PARTITION_FIELDS = [StructField(name, LongType()) for name in ("day", "week", "batch")]


def days_between(df: DataFrame, start: Column, end: Column) -> list[int]:
    """Collect the distinct days in any row's time range (in microseconds). The calendar bounds the result size."""
    ranges = (
        df.select(
            integer_divide(greatest(start, lit(0)), DAY), integer_divide(end, DAY)
        )
        .distinct()
        .collect()
    )
    return sorted(
        {
            day
            for first_day, last_day in ranges
            for day in range(first_day, last_day + 1)
        }
    )


class HistoryTable:
    """A table partitioned by ``event_time`` week and batch, and sorted by day and ``key`` within each partition.

    A replayed batch overwrites its own partitions. Batches run sequentially, so all earlier ones are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        event_time: Column,
        key: str,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._time = event_time
        self._key = key

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch. ``df`` is evaluated more than once, so it should be materialized first."""
        day = integer_divide(self._time, DAY)
        staged = df.withColumns(
            {
                "day": day,
                "week": integer_divide(day, DAYS_PER_PARTITION),
                "batch": lit(batch_id),
            }
        )
        sorted_df = self._dealt_out(staged).sortWithinPartitions(
            "week", "batch", "day", self._key
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("week", "batch").parquet(self._path)

    def recall(self, days: Sequence[int], before: int) -> DataFrame:
        """Read ``days`` from batches earlier than ``before``. Only matching week partitions are listed and scanned."""
        week_paths = [
            f"{self._path}/week={week}"
            for week in sorted({day // DAYS_PER_PARTITION for day in days})
        ]
        existing_paths = [path for path in week_paths if exists(self._spark, path)]
        reader = self._spark.read.schema(
            StructType([*self._schema, *_PARTITION_FIELDS])
        )
        if not existing_paths:
            return reader.parquet().select(self._schema.names)
        history = reader.option("basePath", self._path).parquet(*existing_paths)
        return history.filter(
            f"batch < {before} AND day IN ({', '.join(map(str, days))})"
        ).select(self._schema.names)

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Rebalance a small batch by week. Range-partition a large one, which can split even a single key and day."""
        num_rows = df.count()
        if num_rows <= ROWS_PER_TASK:
            return df.hint("rebalance", "week")
        num_partitions = partitions_for(df.sparkSession, num_rows, ROWS_PER_TASK)
        return df.repartitionByRange(
            num_partitions, "day", self._key, xxhash64(*self._schema.names)
        )


class AlertLog:
    """An append-only table that deduplicates rows across batches, keeping the first. Comparison is null-safe."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._time = zero_if_null(to_micros("transaction_datetime"))
        self._table = AppendTable(spark, path, schema)
        self._raised = HistoryTable(
            spark, f"{path}_by_day", schema, self._time, "transaction_datetime"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows not seen in an earlier batch. Duplicates are combined before the shuffle."""
        candidates = materialize_temp(df.distinct())
        existing = self._raised.recall(
            days_between(candidates, self._time, self._time), before=batch_id
        )
        self._table.append(candidates.subtract(existing), batch_id)
        self._raised.record(self._table.read_batches([batch_id]), batch_id)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._table.read()
