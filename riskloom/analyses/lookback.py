"""Point-in-time features describing a customer's activity before each transaction.

Rolling aggregates, including distinct counts, are differences of running totals, so their cost does not depend on
window size. For distinct counts, a customer's visits to each merchant or country are grouped into sessions in which
no gap exceeds a week. The 7-day distinct count is the number of sessions started so far minus the number whose last
visit was more than a week ago.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct, when

from riskloom.functions.clock import DAY, HOUR, from_micros, to_micros
from riskloom.functions.exact import (
    cents,
    cents_to_dollars,
    zero_if_null,
    integer_divide,
)
from riskloom.functions.measures import (
    false_if_null,
    one_if,
    all_not_null,
    row_count,
    total_cents,
)
from riskloom.operators.joins import look_up
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import HotKeys
from riskloom.operators.timeline import STRICTLY_EARLIER, TimelinePartitioner
from riskloom.sources.storage import materialize_temp
from riskloom.sources.warehouse import Source, Warehouse

WEEK = 7 * DAY
WINDOW_DURATIONS = {"hour": HOUR, "week": WEEK}

TRANSACTION_COLUMNS = (
    "transaction_key",
    "transaction_id",
    "customer_key",
    "transaction_datetime",
    "amount_usd",
)
# Maps each transaction attribute to its (distinct count, first-seen flag) column names.
DISTINCT_FEATURES = {
    "merchant_key": ("week_merchants", "new_merchant"),
    "country": ("week_countries", "new_country"),
}
ROLLING_TOTAL_COLUMNS = (
    "hour_transactions",
    "hour_volume",
    "week_transactions",
    "week_volume",
    "week_merchants",
    "week_countries",
)
OUTPUT_COLUMNS = (
    *TRANSACTION_COLUMNS,
    *ROLLING_TOTAL_COLUMNS,
    "previous_at",
    "new_merchant",
    "new_country",
)


def _is_session_boundary(gap: Column) -> Column:
    return ~false_if_null(gap <= WEEK)


def _compute_features_with_windows(events: DataFrame) -> DataFrame:
    """Compute features for non-skewed customers using window functions that share a single shuffle."""
    customer_window = Window.partitionBy("customer_key").orderBy("micros")

    def sum_older_than(duration: int, value: Column) -> Column:
        return zero_if_null(
            F.sum(value).over(
                customer_window.rangeBetween(Window.unboundedPreceding, -duration - 1)
            )
        )

    micros, flags = col("micros"), {}
    features = {
        "previous_at": F.max(micros).over(
            customer_window.rangeBetween(*STRICTLY_EARLIER)
        )
    }
    for attribute, (count_column, is_new_column) in DISTINCT_FEATURES.items():
        visit_window = Window.partitionBy("customer_key", attribute).orderBy("micros")
        flags[is_new_column] = when(
            all_not_null(attribute), micros == F.min(micros).over(visit_window)
        )
        flags[f"opens_{attribute}"] = one_if(
            all_not_null(attribute)
            & _is_session_boundary(micros - lag(micros).over(visit_window))
        )
        flags[f"closes_{attribute}"] = one_if(
            all_not_null(attribute)
            & _is_session_boundary(lead(micros).over(visit_window) - micros)
        )
        features[count_column] = sum_older_than(
            0, col(f"opens_{attribute}")
        ) - sum_older_than(WEEK, col(f"closes_{attribute}"))
    for name, duration in WINDOW_DURATIONS.items():
        for measure, value in {"transactions": lit(1), "volume": cents()}.items():
            features[f"{name}_{measure}"] = sum_older_than(0, value) - sum_older_than(
                duration, value
            )
    return (
        events.repartition("customer_key")
        .withColumns(flags)
        .withColumns(features)
        .select(*OUTPUT_COLUMNS)
    )


def _aggregate_weekly_visits(events: DataFrame, attribute: str) -> DataFrame:
    """Return the first and last visit per customer, attribute value and calendar week.

    A session boundary cannot fall between the two visits.
    """
    grouped = events.filter(all_not_null(attribute)).groupBy(
        "customer_key", attribute, integer_divide("micros", WEEK).alias("week")
    )
    return materialize_temp(
        grouped.agg(
            F.min("micros").alias("first_visit"), F.max("micros").alias("last_visit")
        )
    )


def _build_session_deltas(
    weekly_visits: DataFrame, attribute: str, count_column: str
) -> DataFrame:
    """Emit a +1 delta when a session starts and a -1 delta one week after its last visit."""
    visit_window = Window.partitionBy("customer_key", attribute).orderBy("week")
    first_visit = col("first_visit")
    last_visit = col("last_visit")
    boundaries = weekly_visits.select(
        "customer_key",
        when(
            _is_session_boundary(first_visit - lag(last_visit).over(visit_window)),
            first_visit,
        ).alias("opened"),
        when(
            _is_session_boundary(lead(first_visit).over(visit_window) - last_visit),
            last_visit + WEEK,
        ).alias("expired"),
    )
    deltas = boundaries.selectExpr(
        "customer_key", f"stack(2, opened, 1, expired, -1) AS (micros, {count_column})"
    )
    return deltas.filter(all_not_null("micros"))


def _build_expiry_deltas(events: DataFrame) -> list[DataFrame]:
    """Build the negative deltas that expire each timestamp's transactions from the hour and week windows."""
    timestamp_totals = events.groupBy("customer_key", "micros").agg(
        row_count().alias("copies"), total_cents().alias("cents")
    )
    return [
        timestamp_totals.selectExpr(
            "customer_key",
            f"micros + {duration} AS micros",
            f"-copies AS {name}_transactions",
            f"-cents AS {name}_volume",
        )
        for name, duration in WINDOW_DURATIONS.items()
    ]


def _compute_features_for_hot_keys(events: DataFrame) -> DataFrame:
    """Compute features for skewed customers by summing window entry and expiry deltas across time partitions."""
    deltas = _build_expiry_deltas(events)
    first_visits = {}
    join_keys = {}
    features = {}
    for attribute, (count_column, is_new_column) in DISTINCT_FEATURES.items():
        weekly_visits = _aggregate_weekly_visits(events, attribute)
        key_name = f"customer_and_{attribute}"
        deltas.append(_build_session_deltas(weekly_visits, attribute, count_column))
        join_keys[key_name] = struct("customer_key", attribute)
        first_visits[key_name] = weekly_visits.groupBy(
            join_keys[key_name].alias(key_name)
        ).agg(F.min("first_visit").alias(f"first_{attribute}"))
        features[is_new_column] = col("micros") == col(f"first_{attribute}")
    for name in WINDOW_DURATIONS:
        features |= {f"{name}_transactions": lit(1), f"{name}_volume": cents()}
    entry_deltas = look_up(events.withColumns(join_keys), **first_visits).withColumns(
        features
    )
    all_deltas = materialize_temp(
        union_by_name(
            [entry_deltas.select(*TRANSACTION_COLUMNS, "micros", *features), *deltas]
        )
    )

    is_transaction = all_not_null("transaction_datetime")
    measures = {name: (F.sum, col(name)) for name in ROLLING_TOTAL_COLUMNS}
    measures["previous_at"] = (F.max, when(is_transaction, col("micros")))
    return (
        TimelinePartitioner(all_deltas, "customer_key")
        .with_earlier(all_deltas, measures)
        .filter(is_transaction)
        .select(*OUTPUT_COLUMNS)
    )


def transaction_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each transaction with first-seen flags and the customer's activity over the preceding hour and week.

    Features are point-in-time correct, so alerts can be reviewed without look-ahead bias. Only strictly earlier
    transactions count, going back 60 minutes or 168 hours inclusive. A merchant or country is new if it appears
    nowhere in the customer's prior history. All features are null for rows with a null customer or timestamp.
    """
    warehouse = Warehouse(spark, source)
    has_key_and_time = all_not_null("customer_key", "transaction_datetime")
    eligible = warehouse.transactions.filter(has_key_and_time).select(
        *TRANSACTION_COLUMNS,
        "merchant_key",
        "location_key",
        to_micros("transaction_datetime").alias("micros"),
    )
    events = look_up(eligible, location_key=warehouse.location_countries).drop(
        "location_key"
    )
    features = HotKeys(eligible, "customer_key").route(
        events,
        ordinary=_compute_features_with_windows,
        hot=_compute_features_for_hot_keys,
    )
    conversions = {
        f"{name}_volume": cents_to_dollars(f"{name}_volume")
        for name in WINDOW_DURATIONS
    }
    conversions["previous_at"] = from_micros("previous_at")
    return union_by_name(
        [
            features.withColumns(conversions),
            warehouse.transactions.filter(~has_key_and_time).select(
                *TRANSACTION_COLUMNS
            ),
        ]
    )
