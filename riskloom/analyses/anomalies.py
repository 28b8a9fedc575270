"""Anomaly detection on transaction hours, amounts and daily volumes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from riskloom import policy
from riskloom.analyses.totals import get_segment_totals
from riskloom.analyses.velocity import get_customer_events
from riskloom.functions.clock import from_micros
from riskloom.functions.exact import (
    CENT,
    HALF_CENT,
    average,
    cents,
    stddev_from_sums,
    cents_to_dollars,
    to_report_decimal,
    lowest_outlier,
    ratio,
    squared,
)
from riskloom.functions.measures import (
    amount_stddev,
    false_if_null,
    mean_amount,
    all_not_null,
    row_count,
    total_cents,
    volume,
)
from riskloom.functions.ordering import ascending, descending
from riskloom.operators.joins import look_up
from riskloom.operators.rows import with_pushdown_barrier, combine_summaries, top_rows
from riskloom.operators.series import (
    share_of_total,
    with_spike_flag,
    with_trailing_volume,
)
from riskloom.operators.timeline import TimelinePartitioner
from riskloom.sources.warehouse import Source, Warehouse


def _z_score() -> Column:
    """Return the z-score of the transaction amount, using the rounded mean and standard deviation."""
    return ratio(expr("amount_usd - avg_amount"), "std_dev_amount")


def compute_amount_baseline(
    transactions: DataFrame, z_limit: int | Decimal = policy.OUTLIER_Z
) -> DataFrame:
    """Return one row with the amounts' ``average``, ``spread`` (standard deviation) and ``lowest_outlier`` threshold."""
    moments = transactions.agg(
        mean_amount().alias("average"), amount_stddev().alias("spread")
    )
    return moments.withColumn(
        "lowest_outlier", lowest_outlier("average", "spread", z_limit)
    )


def _add_z_score(transactions: DataFrame, baseline: Row) -> DataFrame:
    moments = {
        "avg_amount": to_report_decimal(lit(baseline.average)),
        "std_dev_amount": to_report_decimal(lit(baseline.spread)),
    }
    return transactions.withColumns(moments).withColumn("z_score", _z_score())


def time_window_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare activity across off hours, business hours and all other hours.

    Large amounts at night, when oversight is low, suggest fraud. Time windows are based on ``transaction_hour``,
    and a null hour falls under other hours.
    """
    time_windows = get_segment_totals(Warehouse(spark, source), "time_window").select(
        "time_window",
        col("transactions").alias("total_transactions"),
        col("customers").alias("distinct_customers"),
        cents_to_dollars("cents").alias("total_volume"),
        average("cents", "amounts").alias("avg_volume"),
    )
    return time_windows.withColumn(
        "transactions_pct", share_of_total("total_transactions")
    )


def _get_top_rows_per_key(
    dimension: DataFrame, key: str, columns: list[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, ordered by ``columns``, with their row numbers."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(ascending(*columns))
    )
    return dimension.select(key, *columns, row_number.alias(f"{key}_row")).filter(
        col(f"{key}_row") <= limit
    )


def zscore_outliers(
    spark: SparkSession,
    source: Source,
    *,
    z_limit: int | Decimal = policy.OUTLIER_Z,
    limit: int = 100,
) -> DataFrame:
    """Return the top outliers by portfolio-wide z-score, enriched with customer, merchant and location.

    A first pass over the amount column finds the minimum amount that can rank in the top ``limit``, including ties.
    It is pushed down to the second scan as a Parquet filter, so only candidate rows are read in full and joined.
    """
    warehouse = Warehouse(spark, source)
    amounts = warehouse.transactions.select("amount_usd")
    top_n_cutoff = (
        amounts.orderBy(desc("amount_usd"))
        .limit(limit)
        .agg(F.min("amount_usd").alias("last_place"))
    )
    min_candidate_amount = when(
        all_not_null("lowest_outlier"),
        greatest("lowest_outlier", col("last_place") - col("spread") * CENT),
    )
    baseline = (
        combine_summaries(compute_amount_baseline(amounts, z_limit), top_n_cutoff)
        .withColumn("least_contender", floor(min_candidate_amount, 2))
        .first()
    )
    transaction_columns = [
        "transaction_datetime",
        "transaction_type",
        "channel",
        "amount_usd",
    ]
    merchant_columns = ["merchant_name", "merchant_category", "is_shell_merchant"]
    location_columns = ["country", "is_high_risk_country"]
    candidates = warehouse.transactions.filter(
        col("amount_usd") >= baseline.least_contender
    )
    enriched = look_up(
        candidates.select(
            "transaction_id",
            "customer_key",
            "merchant_key",
            "location_key",
            *transaction_columns,
        ),
        customer_key=_get_top_rows_per_key(
            warehouse.customers, "customer_key", ["full_name"], limit
        ),
        merchant_key=_get_top_rows_per_key(
            warehouse.merchants, "merchant_key", merchant_columns, limit
        ),
        location_key=_get_top_rows_per_key(
            warehouse.locations, "location_key", location_columns, limit
        ),
    )
    # Prune join fan-out: a row matching customer row i and merchant row j has i * j - 1 rows ranked ahead or tied.
    enriched = enriched.filter(
        f"coalesce(customer_key_row * merchant_key_row, 1) <= {limit}"
    )
    scored = _add_z_score(enriched, baseline).select(
        "transaction_id",
        "customer_key",
        "full_name",
        *transaction_columns,
        "avg_amount",
        "std_dev_amount",
        "z_score",
        *merchant_columns,
        *location_columns,
    )
    return top_rows(scored, "z_score", limit)


def outlier_profile(
    spark: SparkSession, source: Source, *, z_limit: int | Decimal = policy.OUTLIER_Z
) -> DataFrame:
    """Summarize all high-value outliers by transaction type, shell merchant and high-risk location.

    This shows whether the pattern in the top rows of :func:`zscore_outliers` holds for all outliers.
    """
    warehouse = Warehouse(spark, source)
    baseline = compute_amount_baseline(warehouse.transactions, z_limit).first()
    outliers = warehouse.transactions.filter(
        col("amount_usd") >= baseline.lowest_outlier
    )
    enriched = look_up(
        outliers.select(
            "transaction_type", "amount_usd", "merchant_key", "location_key"
        ),
        merchant_key=warehouse.shell_merchants,
        location_key=warehouse.high_risk_locations,
    )
    group_columns = [
        "transaction_type",
        false_if_null("is_shell").alias("is_shell"),
        false_if_null("is_high_risk").alias("is_high_risk"),
    ]
    profile = (
        _add_z_score(enriched, baseline)
        .groupBy(group_columns)
        .agg(
            row_count().alias("outliers"),
            volume().alias("total_volume"),
            F.min("z_score").alias("min_z_score"),
            F.max("z_score").alias("max_z_score"),
        )
    )
    return profile.select(
        "transaction_type",
        "is_shell",
        "is_high_risk",
        "outliers",
        share_of_total("outliers").alias("outlier_pct"),
        "total_volume",
        "min_z_score",
        "max_z_score",
    )


def customer_amount_outliers(
    spark: SparkSession,
    source: Source,
    *,
    z_limit: int | Decimal = policy.OUTLIER_Z,
    min_history: int = 10,
) -> DataFrame:
    """Return transactions that are high outliers relative to the customer's own spending history.

    An amount that is normal for the portfolio can still be anomalous for its customer. The history includes only
    strictly earlier transactions, so later ones never change a result.
    """
    transactions = Warehouse(spark, source).transactions.filter(
        all_not_null("amount_usd")
    )
    events = get_customer_events(
        transactions, "transaction_key", "transaction_id", "amount_usd"
    )
    moments = {
        "history_transactions": lit(1),
        "total": cents(),
        "squares": squared(cents()),
    }
    histories = TimelinePartitioner(events, "customer_key").with_earlier_totals(
        events, moments
    )
    above_average = cents() > try_divide("total", "history_transactions")
    candidates = histories.filter(
        (col("history_transactions") >= min_history) & above_average
    ).select(
        "transaction_key",
        "transaction_id",
        "customer_key",
        from_micros("micros").alias("transaction_datetime"),
        "amount_usd",
        "history_transactions",
        average("total", "history_transactions").alias("avg_amount"),
        stddev_from_sums("history_transactions", "total", "squares").alias(
            "std_dev_amount"
        ),
    )
    return with_pushdown_barrier(candidates, z_score=_z_score()).filter(
        col("z_score") > z_limit
    )


def daily_spikes(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = policy.SPIKE_WINDOW_DAYS,
    flags: policy.Bands = policy.SPIKE_FLAGS,
) -> DataFrame:
    """Compare daily volume with the rolling average over days with transactions, highest spike ratio first.

    The average includes the current day. A date yields multiple rows if its transactions map to conflicting date
    dimension attributes.
    """
    warehouse = Warehouse(spark, source)
    day_columns = ("transaction_date", "day_of_week", "is_weekend")
    joined = warehouse.daily_totals.join(warehouse.dates, "date_key", "left")
    daily_totals = joined.groupBy(*day_columns).agg(
        F.sum("transactions").alias("total_transactions"),
        F.sum("cents").alias("daily_cents"),
    )
    trailing = with_trailing_volume(
        daily_totals, Window.orderBy(ascending(*day_columns)), window_days
    )
    return with_spike_flag(trailing, flags).orderBy(
        descending("spike_ratio"), *ascending(*day_columns)
    )


def merchant_daily_spikes(
    spark: SparkSession, source: Source, *, window_days: int = policy.SPIKE_WINDOW_DAYS
) -> DataFrame:
    """Return the days on which a merchant's volume is elevated relative to its own rolling average.

    The window runs over daily totals, so even the largest merchant's partition is bounded by the number of days.
    """
    daily_totals = (
        Warehouse(spark, source)
        .transactions.filter(
            all_not_null("merchant_key", "transaction_date", "amount_usd")
        )
        .groupBy("merchant_key", "transaction_date")
        .agg(
            row_count().alias("total_transactions"), total_cents().alias("daily_cents")
        )
    )
    trailing = with_trailing_volume(
        daily_totals,
        Window.partitionBy("merchant_key").orderBy("transaction_date"),
        window_days,
    )
    elevated_threshold = col("trailing_cents") * (policy.ELEVATED_RATIO - HALF_CENT)
    elevated = trailing.filter("trailing_cents > 0").filter(
        expr("daily_cents * trailing_days") >= elevated_threshold
    )
    return with_spike_flag(elevated)
