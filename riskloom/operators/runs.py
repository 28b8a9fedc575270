"""Sessionization: group each key's events into runs with no gap above a limit. Event time is in ``micros``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from riskloom.functions.exact import integer_divide
from riskloom.functions.measures import row_count
from riskloom.operators.joins import look_up
from riskloom.operators.skew import HotKeys


def count_by_time_bucket(events: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Count each key's ``events`` in fixed time buckets of width ``max_gap``.

    No gap within a bucket can exceed ``max_gap``, so :func:`with_run_start` needs only the bucket's
    ``first_micros`` and ``last_micros``. The time range bounds the buckets per key, regardless of event volume.
    """
    buckets = events.groupBy(key, integer_divide("micros", max_gap).alias("cell")).agg(
        F.min("micros").alias("first_micros"),
        F.max("micros").alias("last_micros"),
        row_count().alias("events"),
    )
    return buckets.drop("cell")


def with_run_start(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Group each key's intervals into runs with no gap above ``max_gap``, and add the ``run_start`` time.

    An interval is a time bucket or an existing run, from ``first_micros`` to ``last_micros``. Intervals may overlap.
    """
    window = Window.partitionBy(key).orderBy("first_micros")
    max_previous_end = F.max("last_micros").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("first_micros") - max_previous_end > max_gap, lit(True))
    marked = intervals.withColumn("run_start", when(is_run_start, col("first_micros")))
    return marked.withColumn("run_start", F.max("run_start").over(window))


def filter_long_runs(
    events: DataFrame, key: str, max_gap: int, min_events: int
) -> DataFrame:
    """Return the events in runs of at least ``min_events``, each with its ``run_start``.

    For hot keys, runs are computed from :func:`count_by_time_bucket` and joined back to the events by bucket. This
    keeps even a months-long run distributed across many tasks.
    """

    def filter_by_run_size(intervals: DataFrame) -> DataFrame:
        run_size = F.sum("events").over(Window.partitionBy(key, "run_start"))
        return (
            with_run_start(intervals, key, max_gap)
            .withColumn("size", run_size)
            .filter(col("size") >= min_events)
        )

    def build_bucket_key(time_column: str) -> Column:
        return struct(key, integer_divide(time_column, max_gap).alias("number")).alias(
            "cell"
        )

    def sessionize_by_event(regular_events: DataFrame) -> DataFrame:
        intervals = regular_events.selectExpr(
            "*", "micros AS first_micros", "micros AS last_micros", "1 AS events"
        )
        return filter_by_run_size(intervals).select(*events.columns, "run_start")

    def sessionize_by_bucket(hot_events: DataFrame) -> DataFrame:
        buckets = filter_by_run_size(
            count_by_time_bucket(hot_events, key, max_gap)
        ).select(build_bucket_key("first_micros"), "run_start")
        return look_up(
            hot_events.select("*", build_bucket_key("micros")),
            how="inner",
            cell=buckets,
        ).drop("cell")

    return HotKeys(events, key).route(
        events, ordinary=sessionize_by_event, hot=sessionize_by_bucket
    )
