"""Data quality audits for warehouse issues that silently distort the analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, lit, struct, when

from riskloom.functions.exact import zero_if_null
from riskloom.functions.measures import in_off_hours, is_flagged, all_not_null
from riskloom.operators.joins import look_up
from riskloom.operators.rows import (
    deduplicate_with_counts,
    literal_rows,
    combine_summaries,
    union_by_name,
)
from riskloom.sources.warehouse import Source, Warehouse

# Foreign key relationships as (child table, key column, parent table).
FOREIGN_KEYS = (
    ("fact_transactions", "customer_key", "dim_customer"),
    ("fact_transactions", "account_key", "dim_account"),
    ("fact_transactions", "merchant_key", "dim_merchant"),
    ("fact_transactions", "location_key", "dim_location"),
    ("fact_transactions", "date_key", "dim_date"),
    ("dim_account", "customer_key", "dim_customer"),
    ("dim_customer", "location_key", "dim_location"),
)

_FOREIGN_KEY_METRICS = {
    "child_rows": "sum(children)",
    "null_rows": "sum(children) FILTER (WHERE key IS NULL)",
    "orphan_rows": "sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0)",
    "orphan_keys": "count(key) FILTER (WHERE parents = 0)",
    "repeated_parent_keys": "count(key) FILTER (WHERE parents > 1)",
    "unused_parent_keys": "count(key) FILTER (WHERE children = 0)",
    "joined_rows": "sum(children * if(key IS NULL, 1, greatest(parents, 1)))",
}


def _explode_key_references(warehouse: Warehouse, table: str) -> DataFrame:
    """Explode each row into one row per foreign key relationship that involves the table."""
    key_structs = [
        f"struct({fk_index} AS link, {key} AS key, {table == child} AS is_child)"
        for fk_index, (child, key, parent) in enumerate(FOREIGN_KEYS)
        if table in (child, parent)
    ]
    return warehouse.table(table).selectExpr(f"inline(array({', '.join(key_structs)}))")


def key_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, orphaned and duplicate keys for every foreign key relationship in the warehouse.

    Each table is scanned once and child and parent rows are counted per key, which gives the join cardinality
    without running the join.
    """
    warehouse = Warehouse(spark, source)
    tables = sorted(
        {table for child, _, parent in FOREIGN_KEYS for table in (child, parent)}
    )
    metrics = (
        union_by_name(_explode_key_references(warehouse, table) for table in tables)
        .groupBy("link", "key")
        .agg(
            expr("count_if(is_child) AS children"),
            expr("count_if(NOT is_child) AS parents"),
        )
        .groupBy("link")
        .agg(
            *[
                expr(expression).alias(name)
                for name, expression in _FOREIGN_KEY_METRICS.items()
            ]
        )
    )
    fk_rows = [
        (fk_index, child, key) for fk_index, (child, key, _) in enumerate(FOREIGN_KEYS)
    ]
    foreign_keys = literal_rows(
        spark, fk_rows, "link int, child_table string, key_column string"
    )
    metric_columns = [zero_if_null(name).alias(name) for name in _FOREIGN_KEY_METRICS]
    return foreign_keys.join(metrics, "link", "left").select(
        "child_table", "key_column", *metric_columns
    )


def _count_rule_results(
    rule: str, is_valid: Column, weight: Column | int = 1
) -> Column:
    """Return an aggregate counting checked and failed rows. ``is_valid`` is null where the rule cannot be evaluated."""
    checked = when(is_valid.isNotNull(), weight)
    failed = when(~is_valid, weight)
    counts = [
        zero_if_null(F.sum(checked)).alias("rows_checked"),
        zero_if_null(F.sum(failed)).alias("rows_failed"),
    ]
    return struct(counts).alias(rule)


def _check_dimension_consistency(
    rule: str, fact_pairs: DataFrame, dimension_pairs: DataFrame
) -> DataFrame:
    """Validate fact (key, value) pairs against a dimension and count the results; any matching dimension row is a pass."""
    fact_pairs = deduplicate_with_counts(
        fact_pairs.toDF("key", "value").filter(all_not_null("key", "value"))
    )
    dimension_pairs = dimension_pairs.toDF("key", "value").filter(
        all_not_null("key", "value")
    )
    joined = fact_pairs.join(
        dimension_pairs.distinct().withColumn("confirmed", lit(True)),
        ["key", "value"],
        "left",
    )
    results = joined.groupBy("key", all_not_null("confirmed").alias("passes")).agg(
        F.sum("copies").alias("copies")
    )
    return results.join(dimension_pairs.select("key").distinct(), "key").agg(
        _count_rule_results(rule, col("passes"), col("copies"))
    )


def derived_column_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions whose denormalized columns conflict with each other or with the date or account dimension.

    Analyses read the hour, date and off-hours flag from different columns, so conflicts cause inconsistent results.
    Returns one row per rule. Each rule skips transactions that are missing its required inputs.
    """
    warehouse = Warehouse(spark, source)
    transactions = warehouse.transactions
    accounts = warehouse.accounts
    open_dates = accounts.groupBy("account_key").agg(
        F.min("open_date").alias("open_date")
    )
    rule_counts = combine_summaries(
        transactions.agg(
            _count_rule_results(
                "hour", col("transaction_hour") == hour("transaction_datetime")
            ),
            _count_rule_results(
                "date",
                col("transaction_date") == col("transaction_datetime").cast("date"),
            ),
            _count_rule_results(
                "off_hours", col("is_off_hours") == in_off_hours().cast("int")
            ),
            _count_rule_results(
                "fraud_type", all_not_null("fraud_type") == is_flagged()
            ),
        ),
        _check_dimension_consistency(
            "date_key",
            transactions.select("date_key", "transaction_date"),
            warehouse.dates.select("date_key", "full_date"),
        ),
        _check_dimension_consistency(
            "account_owner",
            transactions.select("account_key", "customer_key"),
            accounts.select("account_key", "customer_key"),
        ),
        look_up(
            transactions.select("account_key", "transaction_date"),
            how="inner",
            account_key=open_dates,
        ).agg(
            _count_rule_results("account_open", expr("open_date <= transaction_date"))
        ),
    )
    return rule_counts.unpivot([], rule_counts.columns, "rule", "tally").select(
        "rule", "tally.*"
    )
