"""Time-ordered window functions that avoid sending a hot key's entire history to a single task.

Event time is in the ``micros`` column; see :func:`riskloom.functions.clock.to_micros`. Each key's history is split
into numbered slices, one window partition each. Data needed from other slices is added as overlap rows, which have
``at_home`` set to false and are dropped after the window is evaluated.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from riskloom.functions.clock import HOUR
from riskloom.functions.exact import zero_if_null, integer_divide
from riskloom.functions.measures import false_if_null, all_not_null
from riskloom.functions.ordering import ascending, sortable_row
from riskloom.operators.joins import look_up
from riskloom.operators.rows import deduplicate_with_counts, union_by_name
from riskloom.operators.skew import SPLITS_PER_PARTITION, HotKeys, Step
from riskloom.session import fixed_partitions
from riskloom.sources.storage import materialize_temp

SLICE_MICROS = 6 * HOUR

STRICTLY_EARLIER = (Window.unboundedPreceding, -1)


def _time_slice(micros: Column) -> Column:
    return when(all_not_null("pieces"), integer_divide(micros, SLICE_MICROS)).otherwise(
        0
    )


def _partition_by_range(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition rows into equal-sized slices. Spark samples the boundaries, so materialize to keep them stable."""
    partitioned = rows.repartitionByRange(
        SPLITS_PER_PARTITION * fixed_partitions(rows.sparkSession),
        *ascending(*sort_columns),
    )
    return materialize_temp(partitioned.withColumn("slice", spark_partition_id()))


def _with_overlap_rows(sliced: DataFrame, overlap: DataFrame) -> DataFrame:
    return union_by_name(
        [
            sliced.withColumn("at_home", lit(True)),
            overlap.withColumn("at_home", lit(False)),
        ]
    )


def _with_adjacent_rows(ranges: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Copy each range's first row to the previous range and its last row to the next, as overlap rows."""
    row = sortable_row(*sort_columns)
    boundaries = ranges.groupBy("slice").agg(
        F.min(row).alias("head"), F.max(row).alias("tail")
    )
    window = Window.orderBy("slice")
    adjacent = boundaries.withColumns(
        {"before": lag("slice").over(window), "after": lead("slice").over(window)}
    )
    overlap = adjacent.selectExpr(
        "stack(2, before, head, after, tail) AS (slice, lent)"
    )
    return _with_overlap_rows(
        ranges, overlap.select("slice", *[f"lent.{name}" for name in sort_columns])
    )


class TimelinePartitioner:
    """Splits each key's history into task-sized slices, choosing a strategy from a sample of ``events``.

    A regular key gets one slice, and a hot key gets one per six hours. Both need a single shuffle. If six hours of
    events are still too many for one task, the hot keys' events are deduplicated with counts and range-partitioned
    into equal-sized slices, which costs two more shuffles of those keys.

    Each method takes the events again, so callers can join or filter them after sampling.
    """

    def __init__(self, events: DataFrame, key: str):
        self._key = key
        self._hot = HotKeys(
            events.withColumn("slice", integer_divide("micros", SLICE_MICROS)),
            key,
            along="slice",
        )

    def with_neighbours(
        self,
        events: DataFrame,
        tie_breakers: Sequence[str],
        max_gap: int,
        summed: Sequence[str] = (),
    ) -> DataFrame:
        """Add the ``gap`` to the previous event, its ``previous_<tie breaker>`` values and a ``shares_instant`` flag.

        If no event precedes within ``max_gap``, ``gap`` is null and the ``previous_*`` columns are undefined. Each row
        represents the first of ``copies`` events with equal time and tie breakers, and holds their ``summed`` totals.
        """
        sort_columns = [self._key, "micros", *tie_breakers]
        sliced = self._cut(
            events.select(*sort_columns, *summed),
            by_time=lambda rows: self._in_time_slices(rows, reach=max_gap),
            by_range=lambda rows: _with_adjacent_rows(
                _partition_by_range(
                    deduplicate_with_counts(rows, summed), sort_columns
                ),
                sort_columns,
            ),
        )
        window = self._window(*tie_breakers)
        previous = {
            f"previous_{name}": lag(name).over(window) for name in sort_columns[1:]
        }
        paired = sliced.withColumns(
            previous | {"next_micros": lead("micros").over(window)}
        ).filter("at_home")
        gap = expr("micros - previous_micros")
        shares_timestamp = false_if_null(
            expr("copies > 1 OR micros IN (previous_micros, next_micros)")
        )
        enriched = paired.withColumns(
            {"gap": when(gap <= max_gap, gap), "shares_instant": shares_timestamp}
        )
        return enriched.drop("slice", "at_home", "previous_micros", "next_micros")

    def with_earlier_totals(
        self, events: DataFrame, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Add the running total of each measure over the key's strictly earlier events, or 0 if there are none."""
        return self.with_earlier(
            events, {name: (F.sum, value) for name, value in measures.items()}
        )

    def with_earlier(
        self, events: DataFrame, measures: Mapping[str, tuple[Callable, Column]]
    ) -> DataFrame:
        """Add a running aggregate over the key's strictly earlier events for each ``(aggregate, value)`` pair.

        Supports ``F.sum``, which gives 0 if there are no earlier events, and ``F.min`` and ``F.max``, which give null.
        """
        key_columns = [self._key, "micros"]
        passthrough = [name for name in events.columns if name not in measures]
        aggregates = {name: aggregate for name, (aggregate, _) in measures.items()}
        values = {name: value for name, (_, value) in measures.items()}

        def aggregate_by_time(rows: DataFrame) -> DataFrame:
            sliced = self._hot.with_pieces(rows).withColumns(
                {**values, "slice": _time_slice(col("micros"))}
            )
            return self._accumulated(
                sliced, aggregates, cut=sliced.filter(all_not_null("pieces"))
            ).select(*passthrough, *measures)

        def aggregate_by_range(rows: DataFrame) -> DataFrame:
            per_timestamp = rows.groupBy(key_columns).agg(
                *[aggregates[name](values[name]).alias(name) for name in measures]
            )
            ranges = _partition_by_range(per_timestamp, key_columns)
            join_key = struct(key_columns).alias("instant")
            totals = self._accumulated(ranges, aggregates, cut=ranges).select(
                join_key, *measures
            )
            return look_up(rows.select(*passthrough, join_key), instant=totals).drop(
                "instant"
            )

        return self._cut(events, aggregate_by_time, aggregate_by_range)

    def totals_ahead(
        self, events: DataFrame, duration: int, summed: Sequence[str]
    ) -> DataFrame:
        """Aggregate a forward-looking window of length ``duration`` from each event time, including both ends.

        Each window has its event count as ``copies``, the totals of ``summed`` and its ``last_micros``, and may
        appear more than once. Totals are the difference of two running totals. A sliding frame would recompute
        every window, which takes quadratic time for a hot key.
        """
        sum_columns = ["copies", *summed]

        def aggregate_by_time(rows: DataFrame) -> DataFrame:
            to_end = self._window().rangeBetween(Window.unboundedPreceding, duration)
            to_start = self._window().rangeBetween(*STRICTLY_EARLIER)
            totals = {
                name: zero_if_null(F.sum(name).over(to_end))
                - zero_if_null(F.sum(name).over(to_start))
                for name in sum_columns
            }
            totals["last_micros"] = F.max("micros").over(to_end)
            return (
                self._in_time_slices(rows, reach=-duration)
                .withColumns(totals)
                .filter("at_home")
                .drop("slice", "at_home")
            )

        def aggregate_by_range(rows: DataFrame) -> DataFrame:
            starts = deduplicate_with_counts(rows, summed).selectExpr(
                "*", "micros AS start", "micros AS last_micros"
            )
            ends = starts.selectExpr(
                self._key, "start", f"start + {duration + 1} AS micros"
            )
            ranges = _partition_by_range(
                union_by_name([starts, ends]), [self._key, "micros"]
            )
            running = self._accumulated(
                ranges,
                dict.fromkeys(sum_columns, F.sum) | {"last_micros": F.max},
                cut=ranges,
            )
            return running.groupBy(self._key, col("start").alias("micros")).agg(
                F.max("last_micros").alias("last_micros"),
                *[
                    expr(f"sum(if(micros = start, -{name}, {name})) AS {name}")
                    for name in sum_columns
                ],
            )

        return self._cut(
            events.select(self._key, "micros", *summed),
            aggregate_by_time,
            aggregate_by_range,
        )

    def _cut(self, events: DataFrame, by_time: Step, by_range: Step) -> DataFrame:
        return (
            self._hot.route(events, ordinary=by_time, hot=by_range)
            if self._hot.clumped
            else by_time(events)
        )

    def _window(self, *tie_breakers: str) -> WindowSpec:
        return Window.partitionBy(self._key, "slice").orderBy(
            "micros", *ascending(*tie_breakers)
        )

    def _in_time_slices(self, events: DataFrame, reach: int) -> DataFrame:
        """Replicate each event into the slices up to ``reach`` after it, or before it if ``reach`` is negative."""
        own_slice = _time_slice(col("micros"))
        furthest_slice = _time_slice(col("micros") + reach)
        sliced = self._hot.with_pieces(events).withColumn(
            "slice", explode(sequence(own_slice, furthest_slice))
        )
        return sliced.withColumns(
            {"at_home": col("slice") == own_slice, "copies": expr("1L")}
        ).drop("pieces")

    def _accumulated(
        self, sliced: DataFrame, aggregates: Mapping[str, Callable], cut: DataFrame
    ) -> DataFrame:
        """Replace each column in ``aggregates`` with its running aggregate over the key's strictly earlier rows.

        ``cut`` holds the rows of keys that span multiple slices. Each of those slices gets a carry-in row with the
        aggregates of all preceding slices.
        """
        earlier_slices = (
            Window.partitionBy(self._key)
            .orderBy("slice")
            .rowsBetween(*STRICTLY_EARLIER)
        )
        carry_in_time = (
            (F.min("micros") - 1).cast(cut.schema["micros"].dataType).alias("micros")
        )
        carry_in_rows = (
            cut.groupBy(self._key, "slice")
            .agg(
                carry_in_time,
                *[
                    aggregate(name).alias(name)
                    for name, aggregate in aggregates.items()
                ],
            )
            .withColumns(
                {
                    name: aggregate(name).over(earlier_slices)
                    for name, aggregate in aggregates.items()
                }
            )
        )
        earlier_rows = self._window().rangeBetween(*STRICTLY_EARLIER)
        totals = {
            name: aggregate(name).over(earlier_rows)
            for name, aggregate in aggregates.items()
        }
        totals |= {
            name: zero_if_null(totals[name])
            for name, aggregate in aggregates.items()
            if aggregate is F.sum
        }
        return (
            _with_overlap_rows(sliced, carry_in_rows)
            .withColumns(totals)
            .filter("at_home")
        )
