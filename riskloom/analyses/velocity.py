"""Velocity checks: customers who transact in quick succession."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, struct, when

from riskloom import policy
from riskloom.functions.clock import (
    MINUTE,
    to_centiminutes,
    from_micros,
    max_duration_rounding_to,
    to_micros,
)
from riskloom.functions.exact import (
    CENT,
    average,
    cents,
    cents_to_dollars,
    to_report_decimal,
    ratio,
)
from riskloom.functions.measures import (
    is_flagged,
    one_if,
    all_not_null,
    row_count,
    volume,
)
from riskloom.operators.joins import skew_safe_left_join, look_up
from riskloom.operators.rows import top_rows
from riskloom.operators.runs import filter_long_runs
from riskloom.operators.timeline import TimelinePartitioner
from riskloom.sources.warehouse import Source, Warehouse


def get_customer_events(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``customer_key``, ``micros`` and the given columns from rows with a non-null customer and timestamp."""
    valid_rows = transactions.filter(
        all_not_null("customer_key", "transaction_datetime")
    )
    return valid_rows.select(
        "customer_key", to_micros("transaction_datetime").alias("micros"), *columns
    )


def _aggregate_rapid_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate rapid transaction pairs per customer. Each duplicate of a row adds one pair with a zero gap."""
    rapid_pairs = pairs.filter("gap IS NOT NULL OR copies > 1").select(
        "customer_key",
        "cents",
        to_centiminutes("gap").alias("gap"),
        when(all_not_null("gap"), expr("cents + previous_cents")).alias("pair_cents"),
        expr("copies - 1 AS copy_pairs"),
    )
    return rapid_pairs.groupBy("customer_key").agg(
        expr("count(gap) + sum(copy_pairs) AS total_transactions"),
        expr("min(if(copy_pairs > 0, 0, gap)) AS least_gap"),
        expr("sum(coalesce(gap, 0)) AS all_gaps"),
        expr(
            "sum(coalesce(pair_cents, 0) + coalesce(copy_pairs * 2 * cents, 0)) AS pair_cents"
        ),
        expr(
            "count(pair_cents) + sum(if(cents IS NULL, 0, copy_pairs)) AS priced_pairs"
        ),
    )


def rapid_transactions(
    spark: SparkSession,
    source: Source,
    *,
    max_gap_minutes: int = policy.RAPID_GAP_MINUTES,
    min_pairs: int = policy.RAPID_MINIMUM,
    limit: int = 50,
) -> DataFrame:
    """Rank customers by how often they transact again within ``max_gap_minutes``.

    Counts pairs of consecutive transactions over the full history. ``avg_amount_usd`` is the mean combined amount
    per pair. Gaps are rounded to hundredths of a minute before comparison with the threshold. Transactions with a
    null customer key are grouped as one customer.
    """
    warehouse = Warehouse(spark, source)
    events = warehouse.transactions.filter(all_not_null("transaction_datetime")).select(
        "customer_key",
        to_micros("transaction_datetime").alias("micros"),
        "transaction_key",
        cents().alias("cents"),
    )
    partitioner = TimelinePartitioner(events, "customer_key")
    pairs = partitioner.with_neighbours(
        events, ["transaction_key", "cents"], max_duration_rounding_to(max_gap_minutes)
    )
    rapid_customers = _aggregate_rapid_pairs(pairs).filter(
        col("total_transactions") >= min_pairs
    )
    customers = warehouse.customers.select(
        "customer_key", "full_name", "country", "kyc_status"
    )
    report = skew_safe_left_join(
        top_rows(rapid_customers, "total_transactions", limit),
        customers,
        "customer_key",
    ).select(
        *customers.columns,
        "total_transactions",
        to_report_decimal(col("least_gap") * CENT).alias("min_transaction_gap"),
        ratio(col("all_gaps") * CENT, "total_transactions").alias(
            "avg_transaction_gap"
        ),
        average("pair_cents", "priced_pairs").alias("avg_amount_usd"),
    )
    return top_rows(report, "total_transactions", limit)


def velocity_windows(
    spark: SparkSession,
    source: Source,
    *,
    span_minutes: int = policy.RAPID_GAP_MINUTES,
    min_transactions: int = policy.RAPID_MINIMUM,
) -> DataFrame:
    """Return the peak window of each customer with at least ``min_transactions`` within ``span_minutes``.

    Each transaction starts a window with inclusive bounds. Ties on transaction count resolve to the earliest window.
    """
    measures = {
        "flagged": one_if(is_flagged()),
        "amounts": one_if(all_not_null("amount_usd")),
        "cents": cents(),
    }
    events = get_customer_events(
        Warehouse(spark, source).transactions,
        *[c.alias(name) for name, c in measures.items()],
    )
    window_totals = TimelinePartitioner(events, "customer_key").totals_ahead(
        events, span_minutes * MINUTE, list(measures)
    )
    sort_key = struct(-col("copies"), "micros", "last_micros", "copies", *measures)
    peak_windows = (
        window_totals.filter(col("copies") >= min_transactions)
        .groupBy("customer_key")
        .agg(F.min(sort_key).alias("span"))
    )
    return peak_windows.select(
        "customer_key",
        from_micros("span.micros").alias("window_start"),
        from_micros("span.last_micros").alias("last_transaction_at"),
        col("span.copies").alias("transactions"),
        col("span.flagged").alias("flagged_transactions"),
        when(col("span.amounts") > 0, cents_to_dollars("span.cents")).alias(
            "total_volume"
        ),
    )


def rapid_bursts(
    spark: SparkSession,
    source: Source,
    *,
    max_gap_minutes: int = policy.RAPID_GAP_MINUTES,
    min_transactions: int = policy.RAPID_MINIMUM,
) -> DataFrame:
    """Sessionize each customer's rapid transactions into bursts for an investigator to review.

    Returns one row per burst. A burst continues until a gap exceeds ``max_gap_minutes`` and can span multiple days.
    """
    transactions = Warehouse(spark, source).transactions
    events = get_customer_events(
        transactions, "merchant_key", "is_flagged", "amount_usd"
    )
    max_gap = max_duration_rounding_to(max_gap_minutes)
    bursts = (
        filter_long_runs(events, "customer_key", max_gap, min_transactions)
        .groupBy("customer_key", col("run_start").alias("burst_start"))
        .agg(
            from_micros(F.max("micros")).alias("burst_end"),
            row_count().alias("transactions"),
            count_if(is_flagged()).alias("flagged_transactions"),
            count_distinct("merchant_key").alias("merchants"),
            volume().alias("total_volume"),
        )
    )
    return bursts.withColumn("burst_start", from_micros("burst_start"))


def country_hops(
    spark: SparkSession,
    source: Source,
    *,
    max_gap_minutes: int = policy.RAPID_GAP_MINUTES,
) -> DataFrame:
    """Find a customer's consecutive transactions in different countries within ``max_gap_minutes``.

    This is an impossible-travel check: one of the two transactions was probably made by someone else. Transactions
    with an unknown country are dropped before pairing, so those on either side count as consecutive.
    """
    warehouse = Warehouse(spark, source)
    events = get_customer_events(
        warehouse.transactions, "transaction_key", "location_key"
    )
    with_country = look_up(
        events,
        how="inner",
        location_key=warehouse.location_countries.filter(all_not_null("country")),
    )
    partitioner = TimelinePartitioner(events, "customer_key")
    pairs = partitioner.with_neighbours(
        with_country,
        ["transaction_key", "country"],
        max_duration_rounding_to(max_gap_minutes),
    )
    return pairs.filter("gap IS NOT NULL AND country != previous_country").select(
        "customer_key",
        col("previous_transaction_key").alias("from_transaction_key"),
        col("transaction_key").alias("to_transaction_key"),
        from_micros("micros").alias("transaction_datetime"),
        col("previous_country").alias("from_country"),
        col("country").alias("to_country"),
        to_report_decimal(to_centiminutes("gap") * CENT).alias("gap_minutes"),
    )
