"""Binned, label-free features for transactions, customers and merchants.

Every feature has low cardinality, so the number of distinct feature combinations is bounded regardless of row
count. The models train on those combinations, weighted by their counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    signum,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from riskloom.functions.exact import ColumnOrName, to_column, zero_if_null
from riskloom.functions.measures import (
    in_off_hours,
    false_if_null,
    in_business_hours,
    one_if,
    all_not_null,
    row_count,
)
from riskloom.operators.joins import look_up
from riskloom.operators.skew import HotKeys
from riskloom.scoring.signals import FLAG_SUMS, aggregate_activity
from riskloom.sources.warehouse import Warehouse

# A customer's baseline velocity is the mean daily transaction count over this many preceding days.
VELOCITY_WINDOW_DAYS = 28

TRANSACTION_FEATURES = (
    "amount_band",
    "day_part",
    "burst_band",
    "transaction_type",
    "channel",
    "shell",
    "high_risk",
)
CUSTOMER_FEATURES = (
    "activity",
    "largest_amount",
    "growth",
    "off_hours",
    "shell",
    "high_risk",
)
MERCHANT_FEATURES = ("activity", "typical_amount", "night", "high_risk")

# Proportions are scaled by this factor before log2 binning.
SHARE_STEPS = 25
# Free text is hashed into this many buckets, so high-cardinality values cannot inflate a model.
TEXT_HASH_BUCKETS = 1_024


def log2_band(value: ColumnOrName) -> Column:
    """Bin a value on a signed log2 scale. Magnitudes below 1 map to band 0."""
    number = to_column(value).cast("double")
    return (signum(number) * floor(log2(F.abs(number) + 1))).cast("int")


def _share_band(share: Column) -> Column:
    return log2_band(share * SHARE_STEPS)


def _text_hash_bucket(col_name: str) -> Column:
    return pmod(xxhash64(col_name), lit(TEXT_HASH_BUCKETS)).alias(col_name)


def _customer_day() -> Column:
    return struct("customer_key", "transaction_date").alias("customer_day")


def compute_daily_velocity(transactions: DataFrame) -> DataFrame:
    """Count ``transactions`` per ``customer_day`` and bin the ratio to the baseline velocity as ``burst_band``.

    Transactions with a null customer or date are counted too, and always get band 0.
    """
    daily_counts_df = transactions.groupBy("customer_key", "transaction_date").agg(
        row_count().alias("transactions")
    )
    trailing_window = (
        Window.partitionBy("customer_key")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-VELOCITY_WINDOW_DAYS, -1)
    )
    baseline = greatest(
        F.sum("transactions").over(trailing_window) / VELOCITY_WINDOW_DAYS, lit(1)
    )
    ratio_band = greatest(
        log2_band(floor(col("transactions") / baseline - 0.5)), lit(0)
    )
    burst_band = when(
        all_not_null("customer_key", "transaction_date"), ratio_band
    ).otherwise(0)
    return daily_counts_df.select(
        _customer_day(), "transactions", burst_band.alias("burst_band")
    )


def find_burst_days(transactions: DataFrame) -> DataFrame:
    """Return the small subset of :func:`compute_daily_velocity` rows with a positive ``burst_band``."""
    return (
        compute_daily_velocity(transactions)
        .filter("burst_band > 0")
        .drop("transactions")
    )


def with_burst_band(
    df: DataFrame, bursts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add each transaction's ``burst_band`` from :func:`find_burst_days`, defaulting to 0 on non-burst days."""
    joined_df = look_up(
        df.select("*", _customer_day()), like=hot_keys, customer_day=bursts
    )
    return joined_df.withColumn("burst_band", zero_if_null("burst_band")).drop(
        "customer_day"
    )


def transaction_features(
    warehouse: Warehouse, df: DataFrame, bursts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``TRANSACTION_FEATURES`` for each transaction in ``df``."""
    features_df = df.select(
        *passthrough_cols,
        "customer_key",
        "transaction_date",
        "merchant_key",
        "location_key",
        _text_hash_bucket("transaction_type"),
        _text_hash_bucket("channel"),
        log2_band("amount_usd").alias("amount_band"),
        when(in_off_hours(), "night")
        .when(in_business_hours(), "business")
        .otherwise("other")
        .alias("day_part"),
    )
    enriched_df = look_up(
        features_df,
        merchant_key=warehouse.shell_merchants,
        location_key=warehouse.high_risk_locations,
    )
    risk_flags = {
        "shell": false_if_null("is_shell"),
        "high_risk": false_if_null("is_high_risk"),
    }
    return (
        with_burst_band(enriched_df, bursts)
        .withColumns(risk_flags)
        .select(*passthrough_cols, *TRANSACTION_FEATURES)
    )


def customer_features(warehouse: Warehouse) -> DataFrame:
    """Return ``customer_key`` and the ``CUSTOMER_FEATURES`` for every customer with transactions."""
    transactions_df = warehouse.transactions.filter(all_not_null("customer_key"))
    activity_df = aggregate_activity(
        warehouse, transactions_df, extra=[F.max("amount_usd").alias("largest_amount")]
    )
    rate_bands = [
        _share_band(zero_if_null(name) / col("transactions")).alias(name)
        for name in FLAG_SUMS
    ]
    return activity_df.select(
        "customer_key",
        log2_band("transactions").alias("activity"),
        log2_band("largest_amount").alias("largest_amount"),
        log2_band(try_divide("late_cents", "early_cents")).alias("growth"),
        *rate_bands,
    )


def merchant_features(warehouse: Warehouse) -> DataFrame:
    """Return ``merchant_key`` and the ``MERCHANT_FEATURES`` for every merchant with transactions."""
    transactions_df = warehouse.transactions.filter(all_not_null("merchant_key"))
    enriched_df = look_up(
        transactions_df.select(
            "merchant_key", "location_key", "transaction_hour", "amount_usd"
        ),
        location_key=warehouse.high_risk_locations,
    )
    return enriched_df.groupBy("merchant_key").agg(
        log2_band(row_count()).alias("activity"),
        floor(avg(log2_band("amount_usd"))).alias("typical_amount"),
        _share_band(avg(one_if(in_off_hours()))).alias("night"),
        _share_band(avg(one_if(col("is_high_risk")))).alias("high_risk"),
    )
