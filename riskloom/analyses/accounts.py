"""Account-level fraud exposure and recommended actions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom import policy
from riskloom.functions.exact import to_report_decimal, percent
from riskloom.functions.measures import (
    flagged_volume,
    flagged_volume_over_all_rows,
    row_count,
)
from riskloom.functions.ordering import ascending, descending
from riskloom.operators.joins import skew_safe_left_join
from riskloom.sources.warehouse import Source, Warehouse

EXPOSURE_COLUMNS = (
    "total_transactions",
    "flagged_transactions",
    "flagged_rate_pct",
    "flagged_amount",
    "last_transaction_date",
)


def _add_flagged_rate(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn(
        "flagged_rate_pct", percent("flagged_transactions", "total_transactions")
    )


def aggregate_exposure_by_account(transactions: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate flagged activity by the transactions' customer and account keys, plus any ``extra`` aggregates."""
    accounts = transactions.groupBy("customer_key", "account_key").agg(
        row_count().alias("total_transactions"),
        F.sum("is_flagged").alias("flagged_transactions"),
        flagged_volume_over_all_rows().alias("flagged_amount"),
        F.max("transaction_date").alias("last_transaction_date"),
        *extra,
    )
    return _add_flagged_rate(accounts)


def meets_freeze_criteria() -> Column:
    """Return the action list's freeze predicate for rows of :func:`aggregate_exposure_by_account`."""
    meets_min_flagged = col("flagged_transactions") >= policy.ACTION_MIN_FLAGGED
    return meets_min_flagged & policy.meets_freeze_rule(
        col("flagged_rate_pct"), col("flagged_amount")
    )


def add_recommended_action(accounts: DataFrame) -> DataFrame:
    """Add ``recommended_actions`` to the output of :func:`aggregate_exposure_by_account`."""
    action = policy.recommended_action(col("flagged_rate_pct"), col("flagged_amount"))
    return accounts.withColumn("recommended_actions", action)


def get_accounts_to_freeze(transactions: DataFrame) -> DataFrame:
    """Apply the dashboard's freeze rule per account across all customers, with an unrounded rate and no minimum count."""
    accounts = transactions.groupBy("account_key").agg(
        (F.sum("is_flagged") * 100 >= row_count() * policy.FREEZE_RATE).alias(
            "mostly_flagged"
        ),
        flagged_volume().alias("flagged_amount"),
    )
    return accounts.filter(
        col("mostly_flagged") & (col("flagged_amount") >= policy.FREEZE_AMOUNT)
    )


def _join_dimension(exposure: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join a dimension and re-aggregate. Duplicate dimension rows collapse into one row but multiply its totals."""
    joined = skew_safe_left_join(exposure, dimension, key)
    return joined.groupBy(
        [name for name in joined.columns if name not in EXPOSURE_COLUMNS]
    ).agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("flagged_transactions").alias("flagged_transactions"),
        to_report_decimal(F.sum("flagged_amount")).alias("flagged_amount"),
        F.max("last_transaction_date").alias("last_transaction_date"),
    )


def account_actions(
    spark: SparkSession, source: Source, *, min_flagged: int = policy.ACTION_MIN_FLAGGED
) -> DataFrame:
    """Recommend freezing, escalating, monitoring or reviewing each account with at least ``min_flagged`` flags.

    Transactions are aggregated before the dimension joins. The threshold is applied after the joins, because
    fan-out from duplicate dimension rows can push an account over it.
    """
    warehouse = Warehouse(spark, source)
    customer_columns = ["full_name", "country", "kyc_status"]
    account_columns = ["account_type", "account_status", "current_balance"]
    exposure = aggregate_exposure_by_account(warehouse.transactions).filter(
        col("flagged_transactions") >= min(min_flagged, 1)
    )
    exposure = _join_dimension(
        exposure,
        warehouse.customers.select("customer_key", *customer_columns),
        "customer_key",
    )
    exposure = _join_dimension(
        exposure,
        warehouse.accounts.select("account_key", "account_id", *account_columns),
        "account_key",
    )
    actionable = _add_flagged_rate(
        exposure.filter(col("flagged_transactions") >= min_flagged)
    )
    actions = add_recommended_action(
        actionable.selectExpr(
            "account_id", *customer_columns, *account_columns, *EXPOSURE_COLUMNS
        )
    )
    return actions.orderBy(descending("flagged_amount"), *ascending("account_id"))


def closed_but_active(spark: SparkSession, source: Source) -> DataFrame:
    """Return closed accounts that meet the freeze criteria, which suggests a gap in status enforcement."""
    warehouse = Warehouse(spark, source)
    freeze_candidates = aggregate_exposure_by_account(warehouse.transactions).filter(
        meets_freeze_criteria()
    )
    closed = freeze_candidates.join(warehouse.closed_accounts, "account_key")
    return closed.select("customer_key", "account_key", *EXPOSURE_COLUMNS)
