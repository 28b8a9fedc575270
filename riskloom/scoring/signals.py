"""Aggregate transactions into counters, and derive risk signals, points and tiers from them.

Counters are additive, so those of separate sets of transactions can be summed or subtracted.
The watchlist, its monthly history, its refresh after corrections and its streaming version all rely on this.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
)

from riskloom.functions.exact import (
    cents,
    zero_if_null,
    percent,
    ratio,
    to_wide_decimal,
)
from riskloom.functions.measures import all_not_null, row_count
from riskloom.operators.joins import skew_safe_left_join, look_up
from riskloom.operators.rows import union_by_name
from riskloom.policy import SCORECARD, Scorecard
from riskloom.sources.storage import Location, table_path
from riskloom.sources.warehouse import Warehouse

# "*_known" counts a flag's non-null values, so its sum can be reset to null when corrections remove the last one.
# "*_blanks" counts the rows in a period with a null amount.
FLAG_SUMS = ("off_hours", "shell", "high_risk")
COUNTERS = (
    "transactions",
    "off_hours",
    "off_hours_known",
    "merchant_rows",
    "shell",
    "shell_known",
    "location_rows",
    "high_risk",
    "high_risk_known",
    "early_rows",
    "early_blanks",
    "early_cents",
    "late_rows",
    "late_blanks",
    "late_cents",
)

SIGNALS = (
    "off_hours_pct",
    "spend_multiplier",
    "shell_rate_pct",
    "high_risk_country_rate_pct",
)
POINTS = (
    "off_hours_score",
    "spend_multiplier_score",
    "shell_merchant_score",
    "high_risk_country_score",
    "kyc_status_score",
)

WATCHLIST_TABLE = "customer_watchlist"

SCORED_COLUMNS = (
    "customer_key",
    "merchant_key",
    "location_key",
    "transaction_date",
    "amount_usd",
    "is_off_hours",
)


def _flag_counters(name: str, flag_column: str) -> list[Column]:
    return [F.sum(flag_column).alias(name), count(flag_column).alias(f"{name}_known")]


def _period_counters(prefix: str, in_period: Column) -> list[Column]:
    return [
        count_if(in_period).alias(f"{prefix}_rows"),
        count_if(in_period & isnull("amount_usd")).alias(f"{prefix}_blanks"),
        F.sum(when(in_period, zero_if_null(cents())).otherwise(0)).alias(
            f"{prefix}_cents"
        ),
    ]


def aggregate_activity(
    warehouse: Warehouse,
    transactions: DataFrame,
    scorecard: Scorecard = SCORECARD,
    also_by: Iterable[Column] = (),
    extra: Iterable[Column] = (),
) -> DataFrame:
    """Compute per-customer counters for all four behaviour signals, plus any ``extra`` aggregates, in one pass."""
    enriched = look_up(
        transactions.select(*SCORED_COLUMNS),
        merchant_key=warehouse.merchant_flags,
        location_key=warehouse.location_flags,
    )
    transaction_date = col("transaction_date")
    return enriched.groupBy("customer_key", *also_by).agg(
        row_count().alias("transactions"),
        *_flag_counters("off_hours", "is_off_hours"),
        expr("sum(coalesce(merchant_rows, 1)) AS merchant_rows"),
        *_flag_counters("shell", "is_shell_merchant"),
        expr("sum(coalesce(location_rows, 1)) AS location_rows"),
        *_flag_counters("high_risk", "is_high_risk_country"),
        *_period_counters("early", transaction_date < scorecard.cutoff),
        *_period_counters("late", transaction_date >= scorecard.cutoff),
        *extra,
    )


def sum_counters(*counter_dfs: DataFrame) -> DataFrame:
    """Sum each customer's counters across the given DataFrames."""
    combined = union_by_name(
        df.selectExpr("customer_key", *COUNTERS) for df in counter_dfs
    )
    totals = combined.groupBy("customer_key").agg(
        *[expr(f"sum({name}) AS {name}") for name in COUNTERS]
    )
    nullable_flag_sums = {
        name: expr(f"if({name} = 0 AND {name}_known = 0, NULL, {name})")
        for name in FLAG_SUMS
    }
    return totals.withColumns(nullable_flag_sums)


def negate_counters(counters: DataFrame) -> DataFrame:
    """Negate the counters so that adding them to a total retracts their transactions."""
    return counters.selectExpr(
        "customer_key", *[f"-{name} AS {name}" for name in COUNTERS]
    )


def _spend_multiplier(scorecard: Scorecard) -> Column:
    """Return the ratio of late-period to early-period mean spend.

    Rows outside a period count as 0 in its mean, so the result is close to the ratio of the period totals.
    """
    numerator = to_wide_decimal("late_cents") * expr("transactions - early_blanks")
    denominator = to_wide_decimal("early_cents") * expr("transactions - late_blanks")
    return when(
        least("early_rows", "late_rows") >= scorecard.min_period_rows,
        ratio(numerator, denominator),
    )


def kyc_points(scorecard: Scorecard) -> Column:
    """Return the points for a customer row's ``kyc_status``."""
    branches = [
        when(col("kyc_status") == status, points)
        for status, points in scorecard.kyc_status
    ]
    return coalesce(*branches, lit(0))


def with_score(
    counters: DataFrame, kyc_score: Column, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Add the signals, their points, ``total_risk_score`` and ``risk_tier`` to ``counters``.

    Transactions with a null customer key are not a single customer's history, so they only get the off-hours signal.
    """
    has_customer_key = all_not_null("customer_key")
    signals = {
        "off_hours_pct": percent("off_hours", "transactions"),
        "spend_multiplier": when(has_customer_key, _spend_multiplier(scorecard)),
        "shell_rate_pct": when(has_customer_key, percent("shell", "merchant_rows")),
        "high_risk_country_rate_pct": when(
            has_customer_key, percent("high_risk", "location_rows")
        ),
    }
    multiplier = col("spend_multiplier")
    points = {
        "off_hours_score": scorecard.off_hours.of(col("off_hours_pct")),
        "spend_multiplier_score": when(multiplier.isNull(), 0).otherwise(
            scorecard.spend_multiplier.of(multiplier)
        ),
        "shell_merchant_score": scorecard.shell_merchant.of(col("shell_rate_pct")),
        "high_risk_country_score": scorecard.high_risk_country.of(
            col("high_risk_country_rate_pct")
        ),
        "kyc_status_score": kyc_score,
    }
    return (
        counters.withColumns(signals)
        .withColumns(points)
        .withColumn("total_risk_score", reduce(add, map(col, POINTS)))
        .withColumn("risk_tier", scorecard.tiers.of(col("total_risk_score")))
    )


def worst_kyc_points(
    warehouse: Warehouse, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Return the highest ``kyc_status_score`` per ``customer_key``, since a customer can have multiple rows."""
    return warehouse.customers.groupBy("customer_key").agg(
        F.max(kyc_points(scorecard)).alias("kyc_status_score")
    )


def with_highest_score(
    warehouse: Warehouse,
    counters: DataFrame,
    scorecard: Scorecard = SCORECARD,
    kyc_scores: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`with_score` using :func:`worst_kyc_points`, or precomputed ``kyc_scores`` if provided."""
    kyc_scores = (
        worst_kyc_points(warehouse, scorecard) if kyc_scores is None else kyc_scores
    )
    return with_score(
        counters.join(kyc_scores, "customer_key", "left"),
        zero_if_null("kyc_status_score"),
        scorecard,
    )


def get_highest_scores(watchlist: DataFrame) -> DataFrame:
    """Return the highest ``total_risk_score`` and its ``risk_tier`` per ``customer_key``, including the null key."""
    highest_score = F.max(struct("total_risk_score", "risk_tier")).alias("highest")
    return (
        watchlist.groupBy("customer_key")
        .agg(highest_score)
        .select("customer_key", "highest.*")
    )


def customer_scores(
    warehouse: Warehouse,
    scorecard: Scorecard = SCORECARD,
    stored: Location | None = None,
) -> DataFrame:
    """Return the highest watchlist score for each non-null customer key with transactions.

    When read from the ``stored`` directory, the result has only the key, ``total_risk_score`` and ``risk_tier``.
    """
    if stored:
        return get_highest_scores(
            get_scored_customers(warehouse, stored=stored).filter(
                all_not_null("customer_key")
            )
        )
    customer_transactions = warehouse.transactions.filter(all_not_null("customer_key"))
    return with_highest_score(
        warehouse,
        aggregate_activity(warehouse, customer_transactions, scorecard),
        scorecard,
    )


def get_scored_customers(
    warehouse: Warehouse,
    scorecard: Scorecard = SCORECARD,
    stored: Location | None = None,
) -> DataFrame:
    """Score every customer key with transactions, including null. Duplicate customer rows are scored separately.

    If ``stored`` is given, read the watchlist from that directory without scanning transactions.
    """
    if stored:
        return warehouse.spark.read.parquet(table_path(stored, WATCHLIST_TABLE)).drop(
            "risk_percentile"
        )
    counters = aggregate_activity(warehouse, warehouse.transactions, scorecard)
    customers = warehouse.customers.select(
        "customer_key", "full_name", "country", "kyc_status", "customer_segment"
    )
    scored = with_score(
        skew_safe_left_join(counters, customers, "customer_key"),
        kyc_points(scorecard),
        scorecard,
    )
    return scored.selectExpr(
        *customers.columns, *SIGNALS, *POINTS, "total_risk_score", "risk_tier"
    )
