"""Alert rule mining: find attribute combinations for which most transactions are flagged.

A rule is a row of eight attributes, with null as a wildcard. Its support (the number of flagged transactions it
matches) cannot increase as conditions are added, so candidates are expanded one attribute at a time and pruned once
they fall below the minimum support.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, desc, expr, struct

from riskloom.etl.curated import join_customers_and_accounts
from riskloom.functions.exact import cents_to_dollars, zero_if_null, percent
from riskloom.functions.measures import (
    flagged_cents,
    is_flagged,
    one_if,
    all_not_null,
    row_count,
)
from riskloom.functions.ordering import ascending
from riskloom.operators.joins import look_up
from riskloom.session import run_concurrently
from riskloom.sources.storage import Workspace
from riskloom.sources.warehouse import Source, Warehouse

FACT_ATTRIBUTES = ("channel", "transaction_type", "is_off_hours")
# Maps each dimension table to its join key, followed by the attributes it provides.
DIMENSIONS = {
    "dim_location": ("location_key", "country"),
    "dim_merchant": ("merchant_key", "merchant_category"),
    "dim_customer": ("customer_key", "kyc_status", "customer_segment"),
    "dim_account": ("account_key", "account_type"),
}
ATTRIBUTES = (
    *FACT_ATTRIBUTES,
    *(name for _, *names in DIMENSIONS.values() for name in names),
)
COUNTS = ("total_transactions", "flagged_transactions", "flagged_cents")


def _count_attribute_combinations(
    warehouse: Warehouse, workspace: Workspace
) -> DataFrame:
    """Aggregate transactions by attribute combination, so later steps do not rescan the fact table."""

    def deduplicate_dimension(table: str) -> tuple[str, DataFrame]:
        join_key, *attributes = DIMENSIONS[table]
        min_values = [F.min(name).alias(name) for name in attributes]
        return join_key, workspace.keep(
            warehouse.table(table).groupBy(join_key).agg(*min_values)
        )

    dimensions = dict(
        run_concurrently(warehouse.spark, deduplicate_dimension, DIMENSIONS)
    )
    transactions = warehouse.transactions.select(
        *dimensions,
        *FACT_ATTRIBUTES,
        "is_flagged",
        flagged_cents().alias("flagged_cents"),
    )
    enriched = join_customers_and_accounts(transactions, dimensions, workspace)
    return (
        look_up(enriched, like=transactions, location_key=dimensions["location_key"])
        .groupBy(*ATTRIBUTES)
        .agg(
            row_count().alias("total_transactions"),
            count_if(is_flagged()).alias("flagged_transactions"),
            F.sum("flagged_cents").alias("flagged_cents"),
        )
    )


def _expand_candidate_rules(
    candidates: DataFrame, prefix_attributes: Sequence[str], min_support: int
) -> DataFrame:
    """Expand each candidate into variants with and without a condition on the last of ``prefix_attributes``.

    Candidates whose prefix has support below ``min_support`` are pruned. Duplicates are merged by summing their counts.
    """
    attribute = prefix_attributes[-1]
    rule = struct(*prefix_attributes).alias("rule")
    expanded = candidates.withColumn(
        attribute, expr(f"explode(array_distinct(array({attribute}, NULL)))")
    )
    frequent_prefixes = (
        expanded.filter("flagged_transactions > 0")
        .groupBy(*prefix_attributes)
        .agg(F.sum("flagged_transactions").alias("support"))
        .filter(col("support") >= min_support)
    )
    frequent_candidates = look_up(
        expanded.select("*", rule), "left_semi", rule=frequent_prefixes.select(rule)
    )
    return frequent_candidates.groupBy(*ATTRIBUTES).agg(
        *[F.sum(name).alias(name) for name in COUNTS]
    )


def _condition_bitmask() -> Column:
    """Return a bitmask with one bit set for each attribute the rule constrains."""
    return sum(
        one_if(all_not_null(name)) * (1 << bit_index)
        for bit_index, name in enumerate(ATTRIBUTES)
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose conditions are a strict superset of another rule's.

    Each rule has few subsets, so they are enumerated and semi-joined against the other rules.
    """
    keyed_rules = rules.select(
        "*", struct(*ATTRIBUTES).alias("rule"), _condition_bitmask().alias("own")
    )
    subset_masks = expr(
        "explode(filter(sequence(1, own), mask -> mask != own AND mask & own = mask))"
    )
    masked_attributes = [
        expr(f"if(getbit(mask, {bit_index}) = 1, {name}, NULL) AS {name}")
        for bit_index, name in enumerate(ATTRIBUTES)
    ]
    subsets = keyed_rules.withColumn("mask", subset_masks).select(
        "rule", struct(masked_attributes).alias("part")
    )
    redundant_rules = look_up(
        subsets, "left_semi", part=keyed_rules.selectExpr("rule AS part")
    )
    return keyed_rules.join(
        redundant_rules.select("rule").distinct(), "rule", "left_anti"
    ).select(rules.columns)


def fraud_rule_mining(
    spark: SparkSession,
    source: Source,
    *,
    min_flagged: int = 10,
    one_in: int = 1_000,
    min_flagged_pct: int | Decimal = 70,
) -> DataFrame:
    """Mine candidate alert rules: minimal attribute combinations for which most transactions are flagged.

    A rule qualifies if its flagged count is at least ``min_flagged``, at least ``1 / one_in`` of all flagged
    transactions, and at least ``min_flagged_pct`` percent of its matches. It is omitted if a non-empty proper subset
    of its conditions also qualifies. Duplicate dimension keys are resolved by taking the minimum of each attribute.
    No sampling is used.
    """
    with Workspace(spark) as workspace:
        candidates = workspace.keep(
            _count_attribute_combinations(Warehouse(spark, source), workspace)
        )
        (total_flagged,) = candidates.agg(
            zero_if_null(F.sum("flagged_transactions"))
        ).first()
        min_support = max(min_flagged, -(-total_flagged // one_in))
        for depth in range(1, len(ATTRIBUTES) + 1):
            candidates = workspace.keep(
                _expand_candidate_rules(candidates, ATTRIBUTES[:depth], min_support)
            )

        meets_min_confidence = (
            col("flagged_transactions") * 100
            >= col("total_transactions") * min_flagged_pct
        )
        rules = candidates.filter(meets_min_confidence).withColumn(
            "conditions", bit_count(_condition_bitmask())
        )
        minimal_rules = workspace.hand_over(
            _filter_minimal_rules(rules.filter("conditions > 0"))
        )
    return minimal_rules.select(
        *ATTRIBUTES,
        "conditions",
        "total_transactions",
        "flagged_transactions",
        percent("flagged_transactions", "total_transactions").alias("flagged_pct"),
        cents_to_dollars(zero_if_null("flagged_cents")).alias("flagged_volume"),
    ).orderBy(desc("flagged_transactions"), *ascending(*ATTRIBUTES))
