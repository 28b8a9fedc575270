"""Fraud exposure by fraud type, month and transaction size, plus a drill-down cube."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    trunc,
)

from riskloom import policy
from riskloom.analyses.totals import CALENDAR_MONTH
from riskloom.functions.clock import month_label
from riskloom.functions.exact import (
    AMOUNT_TYPE,
    cents,
    cents_to_dollars,
    to_report_decimal,
    zero_if_null,
    percent,
    integer_divide,
)
from riskloom.functions.measures import (
    customer_count,
    is_flagged,
    mean_amount,
    row_count,
    total_cents,
    volume,
    volume_where,
    weighted_sum,
)
from riskloom.functions.ordering import ascending, descending
from riskloom.operators.joins import look_up
from riskloom.operators.rows import deduplicate_with_counts
from riskloom.operators.series import share_of_total, with_change
from riskloom.sources.warehouse import Source, Warehouse

TOP_PERCENTAGES = (1, 5, 10, 20, 50, 100)

# Width of an amount band in cents. This gives at most a million bands, each with at most a million distinct amounts.
BAND_WIDTH = 1_000_000


def fraud_type_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize transaction count, affected customers and exposure per fraud type, sorted by exposure descending.

    Distinguishes rare, high-value attacks from frequent, low-value ones. Flagged transactions with a null fraud type
    form their own group.
    """
    fraud_types = (
        Warehouse(spark, source)
        .flagged.groupBy("fraud_type")
        .agg(
            row_count().alias("flagged_transactions"),
            customer_count().alias("customers_affected"),
            volume().alias("total_volume_flagged"),
            mean_amount().alias("avg_volume_flagged"),
        )
    )
    with_volume_share = fraud_types.withColumn(
        "pct_of_volume_flagged", share_of_total("total_volume_flagged")
    )
    return with_volume_share.orderBy(
        descending("total_volume_flagged"), *ascending("fraud_type")
    )


def fraud_loss_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each fraud type's exposure by transaction status, sorted by loss descending.

    Exposure is the sum of all flagged amounts. Completed transactions count as ``lost``, failed ones as ``stopped``
    and reversed ones as ``recovered``. The remainder (pending or unknown status) is ``undecided``.
    """
    status_by_outcome = {
        "lost": policy.COMPLETED,
        "stopped": policy.FAILED,
        "recovered": policy.REVERSED,
    }
    fraud_types = (
        Warehouse(spark, source)
        .transactions.filter(is_flagged())
        .groupBy("fraud_type")
        .agg(
            zero_if_null(volume()).alias("exposure"),
            *[
                volume_where(col("status") == status).alias(name)
                for name, status in status_by_outcome.items()
            ],
        )
        .withColumn(
            "undecided",
            to_report_decimal(expr("exposure - lost - stopped - recovered")),
        )
        .withColumn("lost_pct", percent("lost", "exposure"))
    )
    return fraud_types.orderBy(descending("lost"), *ascending("fraud_type"))


def monthly_fraud_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly flagged volume and its month-over-month change, in chronological order.

    The year is used for sorting but dropped from the output, so month names can repeat.
    """
    warehouse = Warehouse(spark, source)
    flagged_with_month = look_up(
        warehouse.flagged.select("date_key", "customer_key", "amount_usd"),
        date_key=deduplicate_with_counts(
            warehouse.dates.select("date_key", *CALENDAR_MONTH)
        ),
    )
    monthly_totals = flagged_with_month.groupBy(*CALENDAR_MONTH).agg(
        weighted_sum().alias("flagged_transactions"),
        customer_count().alias("customers_affected"),
        cents_to_dollars(weighted_sum(cents())).alias("monthly_exposure"),
    )
    month_order = ascending(*CALENDAR_MONTH)
    change_columns = ("prevs_month_exposure", "mom_exposure_change", "mom_change_pct")
    trend = with_change(
        monthly_totals, "monthly_exposure", Window.orderBy(month_order), change_columns
    )
    return trend.orderBy(month_order).drop("year_number", "month_number")


def _find_cutoff_group(groups: DataFrame, descending_window: WindowSpec) -> DataFrame:
    """Return the group containing each cutoff, adding preceding groups' totals to ``taken`` and ``taken_cents``."""
    preceding_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = groups.withColumns(
        {
            "taken": col("taken")
            + zero_if_null(F.sum("transactions").over(preceding_window)),
            "taken_cents": col("taken_cents")
            + zero_if_null(F.sum("total").over(preceding_window)),
        }
    )
    return running_totals.filter(
        "top_transactions BETWEEN taken + 1 AND taken + transactions"
    ).drop("transactions", "total")


def exposure_concentration(
    spark: SparkSession,
    source: Source,
    *,
    top_percentages: tuple[int, ...] = TOP_PERCENTAGES,
) -> DataFrame:
    """Compute the share of fraud exposure in the top N percent of flagged transactions by amount.

    Cutoffs are exact and avoid a global sort: the first pass finds the amount band containing each cutoff, and the
    second finds the exact amount within that band.
    """
    amounts = (
        Warehouse(spark, source)
        .transactions.filter(is_flagged() & (col("amount_usd") > 0))
        .select(
            cents().alias("cents"), integer_divide(cents(), BAND_WIDTH).alias("band")
        )
    )
    aggregates = [row_count().alias("transactions"), F.sum("cents").alias("total")]
    bands = (
        amounts.groupBy("band")
        .agg(*aggregates)
        .selectExpr(
            "*",
            "sum(transactions) OVER () AS all_transactions",
            "sum(total) OVER () AS all_cents",
        )
        .withColumn("top_pct", explode(lit(list(top_percentages))))
        .selectExpr(
            "*", "(all_transactions * top_pct + 99) div 100 AS top_transactions"
        )
        .withColumns({"taken": lit(0), "taken_cents": lit(0)})
    )
    cutoff_window = Window.partitionBy("top_pct")
    cutoff_bands = _find_cutoff_group(bands, cutoff_window.orderBy(desc("band")))
    cutoff_band_amounts = (
        amounts.groupBy("band", "cents")
        .agg(*aggregates)
        .join(broadcast(cutoff_bands), "band")
    )
    top_volume = cents_to_dollars(
        expr("taken_cents + (top_transactions - taken) * cents")
    )
    return _find_cutoff_group(
        cutoff_band_amounts, cutoff_window.orderBy(desc("cents"))
    ).select(
        "top_pct",
        "top_transactions",
        top_volume.alias("top_volume"),
        cents_to_dollars("cents").cast(AMOUNT_TYPE).alias("smallest_amount"),
        percent(top_volume, cents_to_dollars("all_cents")).alias("exposure_pct"),
    )


def fraud_exposure_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of fraud exposure by month, channel, country and fraud type.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in the order above). It
    distinguishes a rolled-up dimension from a null value in the data.
    """
    warehouse = Warehouse(spark, source)
    flagged = warehouse.transactions.filter(is_flagged()).select(
        trunc("transaction_date", "month").alias("month"),
        "channel",
        "location_key",
        "fraud_type",
        "customer_key",
        "amount_usd",
    )
    dimensions = ("month", "channel", "country", "fraud_type")
    pre_aggregated = (
        look_up(flagged, location_key=warehouse.location_countries)
        .groupBy(*dimensions, "customer_key")
        .agg(row_count().alias("transactions"), total_cents().alias("cents"))
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("transactions").alias("flagged_transactions"),
        customer_count().alias("customers_affected"),
        cents_to_dollars(F.sum("cents")).alias("exposure"),
    )
    return cube.select(
        "rolled_up",
        month_label("month").alias("transaction_month"),
        *dimensions[1:],
        "flagged_transactions",
        "customers_affected",
        "exposure",
    )
