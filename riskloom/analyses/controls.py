"""Effectiveness of the bank's controls: account statuses, KYC checks and the freeze rule."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    sqrt,
    struct,
    try_divide,
)

from riskloom import policy
from riskloom.analyses.accounts import meets_freeze_criteria
from riskloom.functions.exact import (
    cents,
    cents_to_dollars,
    to_report_decimal,
    zero_if_null,
    percent,
    ratio,
    to_wide_decimal,
)
from riskloom.functions.measures import (
    false_if_null,
    is_flagged,
    one_if,
    all_not_null,
    row_count,
    volume_where,
)
from riskloom.functions.ordering import ascending, descending
from riskloom.functions.text import normalize_text
from riskloom.operators.joins import look_up
from riskloom.sources.warehouse import Source, Warehouse


def account_status_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize transactions on closed, frozen and dormant accounts by channel to find status enforcement gaps.

    An account with multiple restricted statuses is counted under each. The warehouse has no status effective date,
    so transactions that predate the status change are included.
    """
    warehouse = Warehouse(spark, source)
    statuses = warehouse.accounts.select(
        "account_key", normalize_text("account_status").alias("account_status")
    )
    attempts = look_up(
        warehouse.transactions.select(
            "account_key", "channel", "status", "is_flagged", "amount_usd"
        ),
        how="inner",
        account_key=statuses.filter(
            col("account_status").isin(*policy.RESTRICTED_STATUSES)
        ).distinct(),
    )
    is_completed = col("status") == policy.COMPLETED
    breaches = attempts.groupBy("account_status", "channel").agg(
        count_distinct("account_key").alias("accounts"),
        row_count().alias("attempts"),
        count_if(is_completed).alias("completed"),
        percent(count_if(is_completed), row_count()).alias("completed_pct"),
        volume_where(is_completed).alias("completed_volume"),
        volume_where(is_completed & is_flagged()).alias("completed_flagged_volume"),
    )
    return breaches.orderBy(
        descending("completed_flagged_volume"), *ascending("account_status", "channel")
    )


def kyc_fraud_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether customers with a weak KYC status have a higher fraud rate.

    ``hit_pct`` is the percentage of each status's transacting customers with a flagged transaction, and ``lift``
    is its ratio to the overall rate. ``z_score`` is the two-proportion z-test against the other statuses; values
    between -2 and 2 are not statistically significant.
    """
    warehouse = Warehouse(spark, source)
    customer_flags = warehouse.transactions.groupBy("customer_key").agg(
        F.max(one_if(is_flagged())).alias("hit")
    )
    status_counts = (
        warehouse.customers.select("customer_key", "kyc_status")
        .distinct()
        .join(customer_flags, "customer_key")
        .groupBy("kyc_status")
        .agg(row_count().alias("customers"), F.sum("hit").alias("customers_hit"))
        .selectExpr(
            "*",
            "sum(customers) OVER () AS everyone",
            "sum(customers_hit) OVER () AS all_hit",
        )
    )
    customers, flagged, total_customers, total_flagged = map(
        col, status_counts.columns[1:]
    )
    other_customers = total_customers - customers
    pooled_rate = total_flagged / total_customers
    rate_difference = flagged / customers - try_divide(
        total_flagged - flagged, other_customers
    )
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(total_customers / customers, other_customers)
    )
    return status_counts.select(
        "kyc_status",
        "customers",
        "customers_hit",
        percent(flagged, customers).alias("hit_pct"),
        ratio(
            to_wide_decimal(flagged) * total_customers,
            to_wide_decimal(total_flagged) * customers,
        ).alias("lift"),
        to_report_decimal(try_divide(rate_difference, standard_error)).alias("z_score"),
    ).orderBy(descending("hit_pct"), *ascending("kyc_status"))


def _aggregate_suspect_accounts_daily(transactions: DataFrame) -> DataFrame:
    """Compute daily totals for the few accounts with enough flagged transactions to be eligible for a freeze."""
    dated_transactions = transactions.filter(
        all_not_null("account_key", "transaction_date")
    )
    flagged_counts = (
        dated_transactions.filter(is_flagged()).groupBy("account_key").count()
    )
    group_columns = ["customer_key", "account_key", "transaction_date"]
    suspect_transactions = look_up(
        dated_transactions.select(
            *group_columns,
            false_if_null(is_flagged()).alias("flag"),
            zero_if_null(cents()).alias("cents")
        ),
        how="left_semi",
        account_key=flagged_counts.filter(col("count") >= policy.ACTION_MIN_FLAGGED),
    )
    return suspect_transactions.groupBy(group_columns).agg(
        expr("count_if(flag) AS flagged"),
        expr("sum(if(flag, cents, 0)) AS flagged_cents"),
        expr("count_if(NOT flag) AS clean"),
        expr("sum(if(flag, 0, cents)) AS clean_cents"),
    )


def freeze_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the benefit and cost of applying the action list's freeze rule nightly.

    ``freeze_date`` is the first date on which a customer's account met the rule at end of day. Subsequent flagged
    transactions count as prevented, and subsequent unflagged ones as blocked.
    """
    running_window = Window.partitionBy("customer_key", "account_key").orderBy(
        "transaction_date"
    )
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def running_total(name: str) -> Column:
        return F.sum(name).over(running_window)

    def remaining_total(name: str) -> Column:
        return F.sum(name).over(unbounded_window) - running_total(name)

    outcome = struct(
        col("transaction_date").alias("freeze_date"),
        cents_to_dollars(running_total("flagged_cents")).alias("exposure_until_freeze"),
        remaining_total("flagged").alias("prevented_transactions"),
        cents_to_dollars(remaining_total("flagged_cents")).alias("prevented_exposure"),
        remaining_total("clean").alias("blocked_clean_transactions"),
        cents_to_dollars(remaining_total("clean_cents")).alias("blocked_clean_volume"),
    )
    daily_snapshots = _aggregate_suspect_accounts_daily(
        Warehouse(spark, source).transactions
    ).withColumns(
        {
            "flagged_transactions": running_total("flagged"),
            "flagged_rate_pct": percent(
                running_total("flagged"),
                running_total("flagged") + running_total("clean"),
            ),
            "flagged_amount": cents_to_dollars(running_total("flagged_cents")),
            "outcome": outcome,
        }
    )
    eligible_by_account = daily_snapshots.filter(meets_freeze_criteria()).groupBy(
        "customer_key", "account_key"
    )
    return eligible_by_account.agg(F.min("outcome").alias("outcome")).select(
        "customer_key", "account_key", "outcome.*"
    )
