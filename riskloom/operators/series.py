"""Window functions over pre-aggregated rows: shares, period-over-period changes, rolling averages and ranks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from riskloom import policy
from riskloom.functions.exact import (
    average,
    cents_to_dollars,
    to_report_decimal,
    zero_if_null,
    percent,
    ratio,
    to_wide_decimal,
)


def share_of_total(column: str) -> Column:
    """Return a column as a percentage of its total. Intended for small aggregates, such as one row per channel."""
    return percent(column, F.sum(column).over(Window.partitionBy()))


def with_change(
    periods: DataFrame,
    column: str,
    window: WindowSpec,
    output_names: tuple[str, str, str],
) -> DataFrame:
    """Add the previous period's value, the change from it and the percentage change as ``output_names``."""
    previous, change, change_pct = output_names
    return (
        periods.withColumn(previous, lag(column).over(window))
        .withColumn(change, to_report_decimal(col(column) - col(previous)))
        .withColumn(change_pct, percent(change, previous))
    )


def with_trailing_volume(
    daily_totals: DataFrame, window: WindowSpec, window_days: int
) -> DataFrame:
    """Add the rolling sum and count of ``daily_cents`` over the last ``window_days`` rows, including the current row."""
    trailing = window.rowsBetween(1 - window_days, Window.currentRow)
    return daily_totals.withColumns(
        {
            "trailing_cents": F.sum("daily_cents").over(trailing),
            "trailing_days": count("daily_cents").over(trailing),
        }
    )


def with_spike_flag(
    daily_totals: DataFrame, bands: policy.Bands = policy.SPIKE_FLAGS
) -> DataFrame:
    """Derive dollar volume, its rolling average, their ratio and a spike flag from :func:`with_trailing_volume`."""
    metrics = daily_totals.withColumns(
        {
            "daily_volume": cents_to_dollars("daily_cents"),
            "rolling_7days_avg": average("trailing_cents", "trailing_days"),
            "spike_ratio": ratio(
                to_wide_decimal("daily_cents") * col("trailing_days"), "trailing_cents"
            ),
        }
    )
    flagged = metrics.withColumn("spike_flag", bands.of(col("spike_ratio")))
    return flagged.drop("daily_cents", "trailing_cents", "trailing_days")


def compute_rank_offsets(rows: DataFrame, column: str, order_by: Column) -> DataFrame:
    """For each distinct value of ``column``, count the rows sorted before it (``rows_ahead``) and ``all_rows``.

    Joining the result back gives ranks and percentiles while only the distinct values pass through a single task.
    """
    preceding = Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    histogram = rows.groupBy(column).count()
    return histogram.select(
        column,
        zero_if_null(F.sum("count").over(preceding)).alias("rows_ahead"),
        F.sum("count").over(Window.partitionBy()).alias("all_rows"),
    )
