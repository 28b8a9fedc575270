"""Tests that timeline operators match a plain per-key window regardless of how events are partitioned."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    spark_partition_id,
    when,
)

from riskloom.functions.clock import DAY, HOUR, MINUTE
from riskloom.functions.exact import zero_if_null
from riskloom.operators.runs import filter_long_runs
from riskloom.operators.timeline import STRICTLY_EARLIER, TimelinePartitioner
from riskloom.session import session_settings
from tests.comparison import assert_same_rows

ROWS = 6_000

# SQL overrides for the key, time and amount of a third of the events, keyed by what those events have in common.
SKEW_SCENARIOS = {
    "nothing": ("key", "micros", "amount"),
    "key": ("7", "micros", "amount"),
    "null key": ("NULL", "micros", "amount"),
    "two hours": ("7", f"{9 * DAY} + id * {2 * HOUR // ROWS}L", "amount"),
    "instant": ("NULL", str(9 * DAY), "id"),
    "everything": ("7", str(9 * DAY), "1"),
}


def key_time_window():
    return Window.partitionBy("key").orderBy("micros")


@pytest.fixture(params=SKEW_SCENARIOS)
def events(spark, request, full_probe):
    base_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "id",
        "pmod(xxhash64(id, 1), 100) AS key",
        f"pmod(xxhash64(id, 2), 2000) * {20 * MINUTE} + {DAY} AS micros",
        "nullif(id % 5, 0) AS amount",
    )
    overrides = zip(
        ("key", "micros", "amount"), SKEW_SCENARIOS[request.param], strict=True
    )
    return base_df.selectExpr(
        *[f"if(id % 3 = 0, {expr}, {name}) AS {name}" for name, expr in overrides]
    )


def test_partitions_are_not_skewed(spark, events):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        paired_df = TimelinePartitioner(events, "key").with_neighbours(
            events, ["amount"], HOUR
        )
        partitions = (
            paired_df.groupBy(spark_partition_id())
            .agg(count("*").alias("size"), F.max("gap"))
            .collect()
        )
    assert max(partition.size for partition in partitions) < ROWS / 4


def test_with_neighbours_matches_lag_window(events):
    window = Window.partitionBy("key").orderBy("micros", asc_nulls_last("amount"))
    gap = col("micros") - lag("micros").over(window)
    expected_df = events.withColumns(
        {
            "gap": when(gap <= HOUR, gap),
            "previous_amount": when(gap <= HOUR, lag("amount").over(window)),
            "shares_instant": count("*").over(key_time_window().rangeBetween(0, 0)) > 1,
        }
    )

    actual_df = TimelinePartitioner(events, "key").with_neighbours(
        events, ["amount"], HOUR
    )
    exploded_df = actual_df.withColumn(
        "copy", F.expr("explode(sequence(1, copies))")
    ).withColumns(
        {
            "gap": F.expr("if(copy > 1, 0, gap)"),
            "previous_amount": F.expr(
                "CASE WHEN copy > 1 THEN amount WHEN gap IS NOT NULL THEN previous_amount END"
            ),
        }
    )
    assert_same_rows(exploded_df.select(expected_df.columns), expected_df)


def test_earlier_totals_exclude_rows_with_same_timestamp(events):
    expected_total = zero_if_null(
        F.sum("amount").over(key_time_window().rangeBetween(*STRICTLY_EARLIER))
    )
    actual_df = TimelinePartitioner(events, "key").with_earlier_totals(
        events, {"total": col("amount")}
    )
    assert_same_rows(actual_df, events.withColumn("total", expected_total))


def test_totals_ahead_match_sliding_window(events):
    forward_window = key_time_window().rangeBetween(0, HOUR)
    expected_df = events.withColumns(
        {
            "amount": zero_if_null(F.sum("amount").over(forward_window)),
            "copies": count("*").over(forward_window),
            "last_micros": F.max("micros").over(forward_window),
        }
    )
    actual_df = TimelinePartitioner(events, "key").totals_ahead(
        events, HOUR, ["amount"]
    )
    assert_same_rows(
        actual_df.select(expected_df.columns).distinct(), expected_df.distinct()
    )


def test_long_runs_span_time_buckets(events):
    continues_run = col("micros") - lag("micros").over(key_time_window()) <= 3 * HOUR
    expected_df = (
        events.withColumn(
            "run_start", when(continues_run, None).otherwise(col("micros"))
        )
        .withColumn("run_start", F.max("run_start").over(key_time_window()))
        .withColumn("size", count("*").over(Window.partitionBy("key", "run_start")))
        .filter("size >= 3")
    )
    assert_same_rows(
        filter_long_runs(events, "key", 3 * HOUR, 3), expected_df.drop("size")
    )
