"""Customer profiling: changes in behaviour over time, and activity in foreign high-risk countries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    least,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from riskloom import policy
from riskloom.functions.exact import (
    average,
    cents,
    stddev_from_sums,
    cents_to_dollars,
    to_report_decimal,
    percent,
    product_exceeds,
    ratio,
    squared,
    to_wide_decimal,
)
from riskloom.functions.measures import (
    in_off_hours,
    in_business_hours,
    one_if,
    all_not_null,
    row_count,
    total_cents,
    weighted_sum,
)
from riskloom.functions.ordering import ascending, descending
from riskloom.operators.joins import skew_safe_left_join, look_up
from riskloom.operators.rows import (
    deduplicate_with_counts,
    with_pushdown_barrier,
    top_rows,
)
from riskloom.sources.warehouse import Source, Warehouse

PERIODS = ("early", "late")


def _activity_aggregates() -> list[Column]:
    return [
        weighted_sum().alias("transactions"),
        weighted_sum(one_if(in_off_hours())).alias("at_night"),
        weighted_sum(one_if(all_not_null("amount_usd"))).alias("amounts"),
        weighted_sum(cents()).alias("cents"),
    ]


def _aggregate_period_activity(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Aggregate activity by customer, period and country. Transactions with a null date fall in the late period."""
    period = when(col("transaction_date") < cutoff, "early").otherwise("late")
    events = warehouse.transactions.filter(all_not_null("customer_key")).select(
        "customer_key",
        "location_key",
        "transaction_hour",
        "amount_usd",
        period.alias("period"),
    )
    events_with_country = look_up(
        events,
        location_key=deduplicate_with_counts(
            warehouse.locations.select("location_key", "country")
        ),
    )
    return events_with_country.groupBy("customer_key", "period", "country").agg(
        *_activity_aggregates(),
        weighted_sum(one_if(in_business_hours())).alias("in_business_hours"),
        weighted_sum(squared(cents())).alias("squares"),
    )


def customer_period_profiles(
    spark: SparkSession, source: Source, *, cutoff: date = policy.CUTOFF
) -> DataFrame:
    """Profile each customer's spending, transaction hours and country count before and after the cutoff.

    Returns the detail underlying :func:`behaviour_shift`, with one row per customer and period.
    """
    transaction_count = F.sum("transactions")
    amount_count = F.sum("amounts")
    spend_cents = F.sum("cents")
    other_hours_count = expr("sum(transactions - at_night - in_business_hours)")
    return (
        _aggregate_period_activity(Warehouse(spark, source), cutoff)
        .groupBy("customer_key", "period")
        .agg(
            transaction_count.alias("total_txn"),
            average(spend_cents, amount_count).alias("avg_spend"),
            stddev_from_sums(amount_count, spend_cents, F.sum("squares")).alias(
                "stddev_spend"
            ),
            percent(F.sum("at_night"), transaction_count).alias("off_hours_pct"),
            percent(F.sum("in_business_hours"), transaction_count).alias(
                "business_hours_pct"
            ),
            percent(other_hours_count, transaction_count).alias("other_hours_pct"),
            count("country").alias("country_count"),
        )
    )


def _period_metrics(period: str) -> list[Column]:
    def value_in_period(name: str) -> Column:
        return when(col("period") == period, col(name))

    transaction_count = F.sum(value_in_period("transactions"))
    return [
        transaction_count.alias(f"{period}_total_txn"),
        average(
            F.sum(value_in_period("cents")), F.sum(value_in_period("amounts"))
        ).alias(f"{period}_avg_spend"),
        percent(F.sum(value_in_period("at_night")), transaction_count).alias(
            f"{period}_off_hours_pct"
        ),
        count(value_in_period("country")).alias(f"{period}_country"),
    ]


def _takeover_flag() -> Column:
    """Classify account takeover risk from the unrounded spend multiplier and the absolute off-hours shift."""
    multiplier = try_divide("late_avg_spend", "early_avg_spend")
    shift = F.abs("off_hours_shift")
    takeover_multiplier, takeover_shift = policy.TAKEOVER_LIMITS
    investigate_multiplier, investigate_shift = policy.INVESTIGATE_LIMITS
    return (
        when(
            (multiplier >= takeover_multiplier) & (shift >= takeover_shift),
            policy.TAKEOVER_FLAG,
        )
        .when(
            (multiplier >= investigate_multiplier) | (shift >= investigate_shift),
            policy.INVESTIGATE_FLAG,
        )
        .otherwise(policy.NORMAL_FLAG)
    )


def behaviour_shift(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = policy.CUTOFF,
    min_transactions: int = 3,
    limit: int = 200,
) -> DataFrame:
    """Return the customers whose spending grew most after the cutoff, flagging likely account takeovers.

    Compromised accounts tend to spend more and at different hours. ``spend_multiplier`` is the ratio of the late mean
    amount to the early one. Customers need at least ``min_transactions`` in each period. Null multipliers sort first.
    """
    warehouse = Warehouse(spark, source)
    period_comparison = (
        _aggregate_period_activity(warehouse, cutoff)
        .groupBy("customer_key")
        .agg(*[measure for period in PERIODS for measure in _period_metrics(period)])
        .filter(
            (col("early_total_txn") >= min_transactions)
            & (col("late_total_txn") >= min_transactions)
        )
        .withColumns(
            {
                "spend_multiplier": ratio("late_avg_spend", "early_avg_spend"),
                "txn_difference": expr("late_total_txn - early_total_txn"),
                "off_hours_shift": to_report_decimal(
                    expr("late_off_hours_pct - early_off_hours_pct")
                ),
            }
        )
    )
    customer_details = warehouse.customers.selectExpr(
        "customer_key",
        "full_name",
        "country AS home_country",
        "kyc_status",
        "customer_segment",
        "preferred_channel",
    )
    top_customers = skew_safe_left_join(
        top_rows(period_comparison, "spend_multiplier", limit),
        customer_details,
        "customer_key",
    ).select(
        *customer_details.columns,
        "early_avg_spend",
        "late_avg_spend",
        "spend_multiplier",
        "early_total_txn",
        "late_total_txn",
        "txn_difference",
        "early_off_hours_pct",
        "late_off_hours_pct",
        "off_hours_shift",
        "early_country",
        "late_country",
        _takeover_flag().alias("risk_flag"),
    )
    return top_rows(top_customers, "spend_multiplier", limit)


def _build_history_splits(transactions: DataFrame) -> DataFrame:
    """For each customer and active day, compute the count and total cents before that day and from that day onward."""
    daily_totals = (
        transactions.filter(
            all_not_null("customer_key", "transaction_date", "amount_usd")
        )
        .groupBy("customer_key", col("transaction_date").alias("onset_date"))
        .agg(row_count().alias("transactions"), total_cents().alias("cents"))
    )
    customer_window = Window.partitionBy("customer_key").orderBy("onset_date")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_totals.select(
        "customer_key",
        "onset_date",
        F.sum("transactions").over(preceding_window).alias("early_txn"),
        F.sum("cents").over(preceding_window).alias("early_cents"),
        F.sum("transactions").over(unbounded_window).alias("all_txn"),
        F.sum("cents").over(unbounded_window).alias("all_cents"),
    ).selectExpr(
        "*", "all_txn - early_txn AS late_txn", "all_cents - early_cents AS late_cents"
    )


def _first_best_split(splits: Column) -> Column:
    """Return the first split that maximizes ``rise**2 / (early_txn * late_txn)``, using exact arithmetic."""

    def select_better_split(best: Column, candidate: Column) -> Column:
        candidate_factors = (
            candidate["rise"],
            candidate["rise"],
            to_wide_decimal(best["early_txn"]) * best["late_txn"],
        )
        best_factors = (
            best["rise"],
            best["rise"],
            to_wide_decimal(candidate["early_txn"]) * candidate["late_txn"],
        )
        return when(
            product_exceeds(candidate_factors, best_factors), candidate
        ).otherwise(best)

    return aggregate(F.slice(splits, 2, size(splits)), splits[0], select_better_split)


def takeover_onset(
    spark: SparkSession,
    source: Source,
    *,
    min_transactions: int = 3,
    min_multiplier: int = 3,
) -> DataFrame:
    """Detect the change point in each customer's spending instead of applying a global cutoff.

    The onset is the date whose increase in mean amount explains the most variance in the customer's amounts, with
    ties broken by earliest date. Only customers whose mean grew by a factor of at least ``min_multiplier`` at that
    date are returned.
    """
    # Scale the difference in means by both counts so that it is an integer.
    scaled_increase = to_wide_decimal("late_cents") * col(
        "early_txn"
    ) - to_wide_decimal("early_cents") * col("late_txn")
    splits = _build_history_splits(Warehouse(spark, source).transactions)
    candidate_splits = with_pushdown_barrier(
        splits.filter(least("early_txn", "late_txn") >= min_transactions),
        rise=scaled_increase,
    )

    # Floating-point scores only prefilter candidates for the exact comparison, and nearly always leave a single date.
    variance_score = F.pow("rise", 2) / col("early_txn") / col("late_txn")
    is_near_best = variance_score >= (1 - 1e-9) * F.max(variance_score).over(
        Window.partitionBy("customer_key")
    )
    split = struct(
        "onset_date", "early_txn", "late_txn", "early_cents", "late_cents", "rise"
    )
    onsets = (
        candidate_splits.filter("rise > 0")
        .withColumn("near_best", is_near_best)
        .filter("near_best")
        .groupBy("customer_key")
        .agg(sort_array(collect_list(split)).alias("shortlist"))
        .select("customer_key", inline(array(_first_best_split(col("shortlist")))))
    )
    meets_multiplier = (
        to_wide_decimal("late_cents") * col("early_txn")
        >= to_wide_decimal("early_cents") * col("late_txn") * min_multiplier
    )
    return onsets.filter((col("early_cents") > 0) & meets_multiplier).select(
        "customer_key",
        "onset_date",
        "early_txn",
        "late_txn",
        average("early_cents", "early_txn").alias("early_avg_spend"),
        average("late_cents", "late_txn").alias("late_avg_spend"),
    )


def _aggregate_foreign_activity(
    warehouse: Warehouse, min_transactions: int
) -> DataFrame:
    high_risk_locations = warehouse.locations.filter(
        "is_high_risk_country = 1"
    ).selectExpr(
        "location_key", "country AS transaction_country", "is_high_risk_country"
    )
    events = warehouse.transactions.select(
        "customer_key",
        "location_key",
        "transaction_date",
        "transaction_hour",
        "amount_usd",
    )
    country_activity = (
        look_up(
            events,
            how="inner",
            location_key=deduplicate_with_counts(high_risk_locations),
        )
        .groupBy("customer_key", "transaction_country", "is_high_risk_country")
        .agg(
            *_activity_aggregates(),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    customer_details = warehouse.customers.selectExpr(
        "customer_key", "full_name", "country AS registered_country"
    )
    return (
        skew_safe_left_join(country_activity, customer_details, "customer_key")
        .filter("transaction_country != registered_country")
        .groupBy(
            "customer_key",
            "full_name",
            "registered_country",
            "transaction_country",
            "is_high_risk_country",
        )
        .agg(
            F.sum("transactions").alias("foreign_transaction_count"),
            cents_to_dollars(F.sum("cents")).alias("foreign_volume_usd"),
            average(F.sum("cents"), F.sum("amounts")).alias("avg_foreign_txn_value"),
            F.sum("at_night").alias("off_hours_txn_count"),
            percent(F.sum("at_night"), F.sum("transactions")).alias("off_hours_pct"),
            F.min("first_date").alias("first_foreign_txn"),
            F.max("last_date").alias("last_foreign_txn"),
        )
        .filter(col("foreign_transaction_count") >= min_transactions)
    )


def high_risk_foreign(
    spark: SparkSession, source: Source, *, min_transactions: int = 3
) -> DataFrame:
    """Find customers who transact repeatedly in foreign high-risk countries, sorted by volume descending.

    Returns one row per customer and transaction country. Customers without a registered country are excluded.
    """
    foreign_activity = _aggregate_foreign_activity(
        Warehouse(spark, source), min_transactions
    )
    return foreign_activity.orderBy(
        descending("foreign_volume_usd"),
        *ascending("customer_key", "transaction_country"),
    )


def foreign_country_spread(
    spark: SparkSession, source: Source, *, min_transactions: int = 3
) -> DataFrame:
    """Count distinct foreign high-risk countries per customer, with the first and last transaction dates.

    Travel may explain one such country, but many are suspicious. Only countries returned by
    :func:`high_risk_foreign` are counted.
    """
    return (
        _aggregate_foreign_activity(Warehouse(spark, source), min_transactions)
        .groupBy("customer_key")
        .agg(
            count_distinct("transaction_country").alias("country_count"),
            F.min("first_foreign_txn").alias("first_foreign_txn"),
            F.max("last_foreign_txn").alias("last_foreign_txn"),
        )
    )
