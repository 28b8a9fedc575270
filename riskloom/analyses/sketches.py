"""Approximate aggregates from mergeable sketches, for profiling portfolios too large to count exactly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    unix_date,
    when,
)

from riskloom.functions.clock import month_label
from riskloom.functions.exact import ColumnOrName, zero_if_null, integer_divide
from riskloom.functions.measures import (
    false_if_null,
    is_flagged,
    all_not_null,
    row_count,
)
from riskloom.operators.rows import literal_rows, union_by_name
from riskloom.sources.storage import Location, replace_table
from riskloom.sources.warehouse import Source, Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KiB per sketch.
SKETCH_PRECISION = 14
# Pre-merge sketches in groups of this many input partitions, so no single task merges all sketches for a month.
MERGE_FAN_IN = 1_000

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}

ENTITY_TYPES = ("customer", "account", "merchant")


def _sketch(value: ColumnOrName) -> Column:
    return hll_sketch_agg(value, SKETCH_PRECISION)


def approx_portfolio_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct transactions, customers and accounts per month and overall in a single scan.

    Builds one HyperLogLog sketch per month and column, and merges them for the ``all`` period. Rows with a null date
    are reported under ``unknown``. Row counts are exact.
    """
    distinct_columns = {
        "approx_transaction_ids": "transaction_id",
        "approx_customers": "customer_key",
        "approx_accounts": "account_key",
    }
    monthly_sketches = (
        Warehouse(spark, source)
        .transactions.withColumn(
            "part", integer_divide(spark_partition_id(), MERGE_FAN_IN)
        )
        .groupBy(trunc("transaction_date", "month").alias("month"), "part")
        .agg(
            row_count().alias("transactions"),
            *[_sketch(column).alias(name) for name, column in distinct_columns.items()],
        )
    )
    periods = array(coalesce(month_label("month"), lit("unknown")), lit("all"))
    default_total_row = literal_rows(
        spark, [("all", 0)], "period string, transactions bigint"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in distinct_columns
    ]
    return (
        union_by_name(
            [monthly_sketches.withColumn("period", explode(periods)), default_total_row]
        )
        .groupBy("period")
        .agg(F.sum("transactions").alias("total_transactions"), *estimates)
    )


def daily_reach_summaries(transactions: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of all customers and flagged customers per channel and day."""
    return (
        transactions.filter(all_not_null("transaction_date"))
        .groupBy("channel", "transaction_date")
        .agg(
            row_count().alias("transactions"),
            _sketch("customer_key").alias("customers"),
            _sketch(when(is_flagged(), col("customer_key"))).alias("flagged_customers"),
        )
    )


def compute_trailing_reach(summaries: DataFrame, span_days: int) -> DataFrame:
    """Merge :func:`daily_reach_summaries` over a trailing window of ``span_days`` days, including the current day."""
    window = (
        Window.partitionBy("channel")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(1 - span_days, 0)
    )
    estimates = [
        zero_if_null(hll_sketch_estimate(hll_union_agg(name).over(window))).alias(
            f"approx_{name}"
        )
        for name in ("customers", "flagged_customers")
    ]
    total = F.sum("transactions").over(window).alias("total_transactions")
    return summaries.select("channel", "transaction_date", total, *estimates)


def approx_customer_reach(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    span_days: int = 30,
) -> DataFrame:
    """Estimate active and fraud-affected customers per channel over a trailing window of days.

    The daily sketches are written to ``daily_reach_summaries``, so :func:`compute_trailing_reach` can reuse them for
    any other window length.
    """
    warehouse = Warehouse(spark, source)
    summaries = daily_reach_summaries(warehouse.transactions)
    return compute_trailing_reach(
        replace_table(
            summaries, warehouse.output_folder(output), "daily_reach_summaries"
        ),
        span_days,
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate amount percentiles of flagged and unflagged transactions per channel, for setting alert thresholds.

    Amounts are long-tailed, so percentiles describe them better than a mean and standard deviation. Each estimate is
    an actual amount from the data.
    """
    channel_stats = (
        Warehouse(spark, source)
        .transactions.filter(all_not_null("amount_usd"))
        .groupBy("channel", false_if_null(is_flagged()).alias("flagged"))
        .agg(
            row_count().alias("transactions"),
            percentile_approx(
                "amount_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return channel_stats.withColumns(quantile_columns).drop("quantiles")


def approx_heavy_hitters(
    spark: SparkSession, source: Source, *, one_in: int = 500
) -> DataFrame:
    """Find customers, accounts and merchants with at least ``1 / one_in`` of all transactions.

    A fixed-size frequent-items sketch selects the candidates, and a second pass counts only those. This avoids a
    shuffle over all keys, and the counts are exact.
    """
    keys = Warehouse(spark, source).transactions.selectExpr(
        *[f"{entity}_key AS {entity}" for entity in ENTITY_TYPES]
    )
    summaries = [
        keys.filter(all_not_null(entity)).stat.freqItems([entity], 0.5 / one_in)
        for entity in ENTITY_TYPES
    ]
    candidates = union_by_name(
        summary.selectExpr(
            f"'{entity}' AS entity_type",
            f"explode({entity}_freqItems) AS key",
            "true AS is_candidate",
        )
        for entity, summary in zip(ENTITY_TYPES, summaries, strict=True)
    )
    counts = (
        keys.unpivot([], list(ENTITY_TYPES), "entity_type", "key")
        .filter(all_not_null("key"))
        .join(broadcast(candidates), ["entity_type", "key"], "left")
        .groupBy(
            "entity_type", when(col("is_candidate"), col("key")).alias("entity_key")
        )
        .agg(row_count().alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("entity_type"))
        )
    )
    heavy_hitters = counts.filter(
        all_not_null("entity_key") & (col("approx_rows") * one_in >= col("total_rows"))
    )
    return heavy_hitters.select(
        "entity_type", "entity_key", "total_rows", "approx_rows"
    )
