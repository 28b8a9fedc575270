"""Account freeze candidates and compliance case files for the top risk tiers.

Each job recomputes customer scores unless ``watchlist`` points to the directory of a stored watchlist.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from riskloom.analyses.accounts import (
    get_accounts_to_freeze,
    meets_freeze_criteria,
    aggregate_exposure_by_account,
)
from riskloom.functions.exact import zero_if_null
from riskloom.functions.measures import (
    flagged_volume,
    false_if_null,
    is_flagged,
    all_not_null,
)
from riskloom.functions.ordering import ascending
from riskloom.operators.joins import skew_safe_left_join, look_up
from riskloom.operators.rows import with_pushdown_barrier, union_by_name
from riskloom.policy import FREEZE_TIERS, SCORECARD, Scorecard
from riskloom.scoring.signals import customer_scores
from riskloom.sources.storage import Location, Workspace
from riskloom.sources.warehouse import Source, Warehouse

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def _get_top_tier_customers(
    warehouse: Warehouse, scorecard: Scorecard, watchlist: Location | None
) -> DataFrame:
    in_top_tier = col("risk_tier").isin(*FREEZE_TIERS)
    scores = with_pushdown_barrier(
        customer_scores(warehouse, scorecard, watchlist), in_top_tier=in_top_tier
    )
    return scores.filter("in_top_tier").select(
        "customer_key", "total_risk_score", "risk_tier"
    )


def freeze_candidates(
    spark: SparkSession,
    source: Source,
    *,
    scorecard: Scorecard = SCORECARD,
    watchlist: Location | None = None,
) -> DataFrame:
    """Return the accounts of critical and high-tier customers, with a null ``account_key`` for those with none."""
    warehouse = Warehouse(spark, source)
    accounts = warehouse.accounts.filter(all_not_null("account_key")).select(
        "customer_key", "account_key"
    )
    candidates = skew_safe_left_join(
        _get_top_tier_customers(warehouse, scorecard, watchlist),
        accounts.distinct(),
        "customer_key",
    )
    return candidates.select(
        "customer_key", "account_key", "total_risk_score", "risk_tier"
    )


def freeze_rule_comparison(
    spark: SparkSession,
    source: Source,
    *,
    scorecard: Scorecard = SCORECARD,
    watchlist: Location | None = None,
) -> DataFrame:
    """Report which of the three freeze rules (dashboard, action list, customer tier) each account matches.

    This reconciles the rules' differing totals. The dashboard rule is evaluated per account, the action list rule per
    account and customer with a minimum of ten flagged transactions, and the tier rule on the account's owner.
    """
    transactions = Warehouse(spark, source).transactions
    accounts_by_rule = {
        "by_dashboard": get_accounts_to_freeze(transactions),
        "by_action_list": aggregate_exposure_by_account(transactions).filter(
            meets_freeze_criteria()
        ),
        "by_tier": freeze_candidates(
            spark, source, scorecard=scorecard, watchlist=watchlist
        ),
    }
    matches = union_by_name(
        df.select("account_key", lit(True).alias(rule))
        for rule, df in accounts_by_rule.items()
    )
    rule_flags = [false_if_null(F.max(rule)).alias(rule) for rule in accounts_by_rule]
    return (
        matches.filter(all_not_null("account_key"))
        .groupBy("account_key")
        .agg(*rule_flags)
    )


def _get_largest_flagged(transactions: DataFrame, examples: int) -> DataFrame:
    """Collect each customer's top ``examples`` flagged transactions by amount.

    Spark applies the per-customer limit map-side before the window's shuffle, so a hot key shuffles few rows.
    """
    rank_window = Window.partitionBy("customer_key").orderBy(
        desc("amount_usd"), *ascending("transaction_datetime", "transaction_id")
    )
    top_flagged = (
        transactions.filter(is_flagged() & all_not_null("amount_usd"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= examples)
    )
    entry = struct(
        "place",
        struct("transaction_id", "transaction_datetime", "amount_usd").alias(
            "transaction"
        ),
    )
    sorted_entries = sort_array(collect_list(entry))
    return top_flagged.groupBy("customer_key").agg(
        sorted_entries["transaction"].alias("largest_flagged")
    )


def customer_case_files(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    scorecard: Scorecard = SCORECARD,
    watchlist: Location | None = None,
    examples: int = 10,
) -> DataFrame:
    """Export one JSON evidence record per critical or high-tier customer, overwriting the previous export."""
    warehouse = Warehouse(spark, source)
    export_path = f"{warehouse.output_folder(output)}/customer_case_files.json"
    top_tier_customers = _get_top_tier_customers(warehouse, scorecard, watchlist).drop(
        "risk_tier"
    )
    key_columns = ["customer_key", "account_key", "merchant_key"]
    transactions = warehouse.transactions.select(
        *key_columns,
        "transaction_id",
        "transaction_datetime",
        "amount_usd",
        "is_flagged",
    )
    with Workspace(spark) as workspace:
        enriched = look_up(
            transactions,
            customer_key=top_tier_customers,
            merchant_key=warehouse.shell_merchants,
        )
        case_transactions = workspace.keep(
            enriched.filter(all_not_null("total_risk_score"))
        )
        summaries = case_transactions.groupBy("customer_key", "total_risk_score").agg(
            sort_array(collect_set("account_key")).alias("account_keys"),
            sort_array(collect_set(when(col("is_shell"), col("merchant_key")))).alias(
                "shell_merchant_keys"
            ),
            count_if(is_flagged()).alias("flagged_transactions"),
            zero_if_null(flagged_volume()).alias("flagged_amount"),
        )
        cases = summaries.join(
            _get_largest_flagged(case_transactions, examples), "customer_key", "left"
        ).withColumn("largest_flagged", coalesce("largest_flagged", array()))
        cases.write.mode("overwrite").options(**JSON_OPTIONS).json(export_path)
    return spark.read.schema(cases.schema).options(**JSON_OPTIONS).json(export_path)
