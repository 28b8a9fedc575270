"""Transaction totals by channel, time window, country, month or day, computed separately or together in one shuffle."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions.exact import cents
from riskloom.functions.measures import (
    in_off_hours,
    customer_count,
    flagged_cents,
    in_business_hours,
    one_if,
    all_not_null,
)
from riskloom.operators.joins import look_up
from riskloom.operators.rows import deduplicate_with_counts
from riskloom.operators.skew import HotKeys
from riskloom.sources.warehouse import Warehouse

CALENDAR_MONTH = ("year_number", "month_number", "month_name", "quarter_name")

# Grouping columns for each segment.
SEGMENTS = {
    "channel": ("channel",),
    "time_window": ("time_window",),
    "country": ("country", "is_high_risk_country"),
    "month": CALENDAR_MONTH,
}


def _time_window() -> Column:
    return (
        when(in_off_hours(), policy.OFF_HOURS_LABEL)
        .when(in_business_hours(), policy.BUSINESS_HOURS_LABEL)
        .otherwise(policy.OTHER_HOURS_LABEL)
    )


def _deduplicate_with_counts(
    dimension: DataFrame, key: str, attributes: list[str]
) -> DataFrame:
    """Deduplicate rows, storing their count in ``<key>_copies`` and setting ``<key>_once`` to 1 on one row per key."""
    is_first = row_number().over(Window.partitionBy(key).orderBy(attributes)) == 1
    deduped = deduplicate_with_counts(
        dimension.select(key, *attributes)
    ).withColumnRenamed("copies", f"{key}_copies")
    return deduped.withColumn(f"{key}_once", is_first.cast("long"))


def segment_totals(warehouse: Warehouse, *segments: str) -> DataFrame:
    """Aggregate transactions by each segment's grouping columns. The columns of other segments are null.

    As in a join, a transaction counts once per matching row in the dimension that provides the grouping columns.

    The distinct customer count shuffles one row per customer and group in each task. In a large table most customers
    appear only once per task, so partial aggregation saves little. With multiple segments, transactions are therefore
    repartitioned by customer first, except for hot keys. This shuffles one narrow row per transaction instead of one
    wide row per transaction and segment.
    """
    group_columns = [name for segment in segments for name in SEGMENTS[segment]]
    dimensions = {}
    if "country" in segments:
        dimensions["location_key"] = _deduplicate_with_counts(
            warehouse.locations, "location_key", list(SEGMENTS["country"])
        )
    if "month" in segments:
        dimensions["date_key"] = _deduplicate_with_counts(
            warehouse.dates, "date_key", list(CALENDAR_MONTH)
        )
    fact_columns = [
        "channel",
        "customer_key",
        "amount_usd",
        "is_flagged",
        "is_off_hours",
        _time_window().alias("time_window"),
    ]
    events = warehouse.transactions.select(*dimensions, *fact_columns)

    def build_segment_columns(segment: str) -> list[Column]:
        weight_factors = [
            expr(
                f"coalesce({key}_{'copies' if SEGMENTS[segment][0] in dimension.columns else 'once'}, 1)"
            )
            for key, dimension in dimensions.items()
        ]
        group_exprs = [
            expr(f"if({name in SEGMENTS[segment]}, {name}, NULL) AS {name}")
            for name in group_columns
        ]
        return [
            lit(segment).alias("segment"),
            *group_exprs,
            reduce(mul, weight_factors, expr("1L")).alias("weight"),
        ]

    projections = [build_segment_columns(segment) for segment in segments]
    segment_columns = (
        projections[0]
        if len(projections) == 1
        else [inline(array(*map(struct, projections)))]
    )
    measures = {
        "transactions": lit(1),
        "amounts": one_if(all_not_null("amount_usd")),
        "cents": cents(),
        "flagged": col("is_flagged"),
        "flagged_cents": flagged_cents().otherwise(0),
        "off_hours": col("is_off_hours"),
    }
    weighted_sums = [
        F.sum(measure * col("weight")).alias(name) for name, measure in measures.items()
    ]

    def aggregate_segments(df: DataFrame) -> DataFrame:
        enriched = look_up(df, like=events, **dimensions)
        segmented = enriched.select(
            "customer_key", "amount_usd", "is_flagged", "is_off_hours", *segment_columns
        )
        return segmented.groupBy("segment", *group_columns).agg(
            customer_count().alias("customers"), *weighted_sums
        )

    if len(segments) == 1:
        return aggregate_segments(events)
    hot_keys = HotKeys(events, "customer_key")
    subtotals = hot_keys.route(
        events,
        ordinary=lambda df: aggregate_segments(df.repartition("customer_key")),
        hot=aggregate_segments,
    )
    return subtotals.groupBy("segment", *group_columns).agg(
        *[F.sum(name).alias(name) for name in ("customers", *measures)]
    )


def get_segment_totals(warehouse: Warehouse, segment: str) -> DataFrame:
    """Return the totals for one segment, using the warehouse's precomputed totals if available."""
    if warehouse.segment_totals is None:
        return segment_totals(warehouse, segment)
    return warehouse.segment_totals.filter(col("segment") == segment)
