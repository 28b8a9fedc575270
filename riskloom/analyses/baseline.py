"""Baseline metrics for normal activity, overall and by channel, KYC status, month and country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trunc

from riskloom.analyses.totals import CALENDAR_MONTH, SEGMENTS, get_segment_totals
from riskloom.functions.clock import month_label
from riskloom.functions.exact import average, cents_to_dollars, zero_if_null, percent
from riskloom.functions.measures import (
    amount_stddev,
    customer_count,
    mean_amount,
    all_not_null,
    row_count,
    total_cents,
    volume,
)
from riskloom.functions.ordering import ascending, descending
from riskloom.operators.joins import look_up
from riskloom.operators.rows import combine_summaries
from riskloom.operators.series import share_of_total, with_change
from riskloom.sources.warehouse import Source, Warehouse

# Columns used to break down the month-over-month volume change.
FACETS = ("channel", "transaction_type", "country", "fraud_type")


def portfolio_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of counts and amount statistics for all transactions.

    The three aggregations read disjoint columns, so together they cost one table scan. A single aggregation would
    shuffle all the other measures along with every transaction id.
    """
    transactions = Warehouse(spark, source).transactions
    return combine_summaries(
        transactions.agg(
            row_count().alias("total_transaction"),
            count_distinct("transaction_id").alias("total_distinct_transaction"),
        ),
        transactions.agg(
            customer_count().alias("total_customer"),
            count_distinct("account_key").alias("total_account"),
        ),
        transactions.agg(
            volume().alias("total_amount"),
            mean_amount().alias("avg_transaction_amount"),
            F.min("amount_usd").alias("min_transaction_amount"),
            F.max("amount_usd").alias("max_transaction_amount"),
            amount_stddev().alias("stv_dev_amount"),
        ),
    )


def _summarize_segment(warehouse: Warehouse, segment: str) -> DataFrame:
    return get_segment_totals(warehouse, segment).select(
        *SEGMENTS[segment],
        col("transactions").alias("total_transactions"),
        col("customers").alias("distinct_customers"),
        cents_to_dollars("cents").alias("total_volume"),
        average("cents", "amounts").alias("avg_transaction_amount"),
    )


def channel_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's share of transactions and volume, largest volume first.

    This is the baseline for interpreting a channel's share of fraud. Channel names are not normalized, and the
    null channel gets its own row.
    """
    channels = _summarize_segment(Warehouse(spark, source), "channel")
    shares = {
        "transaction_pct": share_of_total("total_transactions"),
        "volume_pct": share_of_total("total_volume"),
    }
    return channels.withColumns(shares).orderBy(
        descending("total_volume"), *ascending("channel")
    )


def kyc_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of customers, transactions and volume by KYC status.

    The customer table drives a left join: a customer row with no activity counts as one transaction, duplicate
    customer rows multiply their transactions, and transactions with no matching customer are excluded.
    """
    warehouse = Warehouse(spark, source)
    activity = warehouse.transactions.groupBy("customer_key").agg(
        row_count().alias("transactions"),
        count("amount_usd").alias("amounts"),
        total_cents().alias("cents"),
    )
    customers = warehouse.customers.groupBy("customer_key", "kyc_status").agg(
        row_count().alias("copies")
    )
    status_totals = (
        customers.join(activity, "customer_key", "left")
        .groupBy("kyc_status")
        .agg(
            expr("sum(coalesce(transactions, 1) * copies)").alias("total_transactions"),
            cents_to_dollars(expr("sum(cents * copies)")).alias("total_volume"),
            average(expr("sum(cents * copies)"), expr("sum(amounts * copies)")).alias(
                "avg_transaction_amount"
            ),
            count("customer_key").alias("customers"),
        )
    )
    return status_totals.select(
        "kyc_status",
        "total_transactions",
        "total_volume",
        "avg_transaction_amount",
        share_of_total("total_transactions").alias("transaction_pct"),
        share_of_total("total_volume").alias("volume_pct"),
        share_of_total("customers").alias("customer_pct"),
    ).orderBy(descending("total_volume"), *ascending("kyc_status"))


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly volume and its growth over the previous month with transactions.

    A sudden increase marks the start of a fraud wave. Months come from the date dimension; unmatched transactions
    are grouped into a final row with a null month.
    """
    monthly_totals = _summarize_segment(Warehouse(spark, source), "month")
    month_order = ascending(*CALENDAR_MONTH)
    change_columns = ("prevs_month_volume", "mom_volume_change", "mom_change_pct")
    return with_change(
        monthly_totals, "total_volume", Window.orderBy(month_order), change_columns
    ).orderBy(month_order)


def country_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly volume and month-over-month change by country, grouping the same month across years.

    Transactions are pre-aggregated by day and location before joining the date and location dimensions.
    """
    warehouse = Warehouse(spark, source)
    monthly_totals = (
        warehouse.daily_totals.join(warehouse.dates, "date_key", "left")
        .join(warehouse.locations, "location_key", "left")
        .groupBy("country", "month_number", "month_name")
        .agg(
            F.sum("transactions").alias("total_transactions"),
            average(F.sum("cents"), F.sum("amounts")).alias("avg_volume"),
            cents_to_dollars(F.sum("cents")).alias("total_volume"),
        )
    )
    country_window = Window.partitionBy("country").orderBy(
        ascending("month_number", "month_name")
    )
    change_columns = ("prevs_month_volume", "mom_volume_change", "mom_volume_pt_change")
    return with_change(monthly_totals, "total_volume", country_window, change_columns)


def volume_change_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's volume change by channel, transaction type, country and fraud type.

    Each month is compared with the previous calendar month if both have transactions. Within a ``facet``, the
    per-value changes sum to the month's total change, so a share can be negative or exceed 100.
    """
    warehouse = Warehouse(spark, source)
    transactions = warehouse.transactions.filter(
        all_not_null("transaction_date")
    ).select(
        "transaction_date",
        "channel",
        "transaction_type",
        "location_key",
        "fraud_type",
        "amount_usd",
    )
    stacked_periods = expr(
        "stack(2, booked, cents, NULL, add_months(booked, 1), NULL, cents) AS (month, now, before)"
    )
    comparison = (
        look_up(transactions, location_key=warehouse.location_countries)
        .groupBy(trunc("transaction_date", "month").alias("booked"), *FACETS)
        .agg(zero_if_null(total_cents()).alias("cents"))
        .unpivot(["booked", "cents"], list(FACETS), "facet", "value")
        .select("facet", "value", stacked_periods)
        .groupBy("month", "facet", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    month_window = Window.partitionBy("month", "facet")
    change = cents_to_dollars(zero_if_null("now") - zero_if_null("before"))
    return (
        comparison.withColumn(
            "month_change",
            cents_to_dollars(
                F.sum("now").over(month_window) - F.sum("before").over(month_window)
            ),
        )
        .filter(all_not_null("month_change"))
        .select(
            month_label("month").alias("transaction_month"),
            "facet",
            "value",
            cents_to_dollars(zero_if_null("before")).alias("previous_volume"),
            cents_to_dollars(zero_if_null("now")).alias("total_volume"),
            change.alias("volume_change"),
            percent(change, "month_change").alias("share_of_change_pct"),
        )
    )
