"""Overlap and fraud coverage of the transaction monitoring rules."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftrightunsigned, when, xxhash64

from riskloom import policy
from riskloom.analyses.anomalies import compute_amount_baseline
from riskloom.functions.clock import MINUTE, to_micros
from riskloom.functions.exact import cents_to_dollars, zero_if_null, percent
from riskloom.functions.measures import (
    in_off_hours,
    flagged_cents,
    false_if_null,
    is_flagged,
    one_if,
    all_not_null,
)
from riskloom.operators.joins import look_up
from riskloom.operators.timeline import TimelinePartitioner
from riskloom.sources.warehouse import Source, Warehouse


def _build_rule_events(
    transactions: DataFrame, outlier_threshold: Decimal | None
) -> DataFrame:
    """Project transactions to the columns needed for rule evaluation.

    Rows with a null timestamp cannot trigger the rapid transaction rule, so their customer key is set to null. They
    get a hash-based synthetic timestamp to spread them across time partitions.
    """
    synthetic_micros = shiftrightunsigned(xxhash64("customer_key", "amount_usd"), 8)
    return transactions.select(
        when(all_not_null("transaction_datetime"), col("customer_key")).alias(
            "customer_key"
        ),
        coalesce(to_micros("transaction_datetime"), synthetic_micros).alias("micros"),
        "merchant_key",
        "location_key",
        in_off_hours().alias("is_night"),
        (col("amount_usd") >= outlier_threshold).alias("is_outlier"),
        one_if(is_flagged()).alias("flagged"),
        flagged_cents().alias("flagged_cents"),
    )


def rule_overlap(
    spark: SparkSession,
    source: Source,
    *,
    z_limit: int | Decimal = policy.OUTLIER_Z,
    max_gap_minutes: int = policy.RAPID_GAP_MINUTES,
) -> DataFrame:
    """Aggregate total and flagged activity for each combination of triggered rules.

    The five rules are off-hours, shell merchant, high-risk location, outlier amount and rapid transaction (another by
    the same customer up to ``max_gap_minutes`` earlier). The row where all five are false shows the fraud that no rule
    detects.
    """
    warehouse = Warehouse(spark, source)
    events = _build_rule_events(
        warehouse.transactions,
        compute_amount_baseline(warehouse.transactions, z_limit).first().lowest_outlier,
    )
    enriched = look_up(
        events,
        merchant_key=warehouse.shell_merchants,
        location_key=warehouse.high_risk_locations,
    )

    rule_columns = ["is_night", "is_shell", "is_high_risk", "is_outlier"]
    max_gap = max_gap_minutes * MINUTE
    return (
        TimelinePartitioner(events, "customer_key")
        .with_neighbours(
            enriched, rule_columns, max_gap, summed=["flagged", "flagged_cents"]
        )
        .withColumn(
            "is_rapid",
            all_not_null("customer_key")
            & (all_not_null("gap") | col("shares_instant")),
        )
        .groupBy(
            [false_if_null(name).alias(name) for name in (*rule_columns, "is_rapid")]
        )
        .agg(
            F.sum("copies").alias("total_transactions"),
            F.sum("flagged").alias("flagged_transactions"),
            percent(F.sum("flagged"), F.sum("copies")).alias("flagged_pct"),
            cents_to_dollars(zero_if_null(F.sum("flagged_cents"))).alias(
                "flagged_volume"
            ),
        )
    )
