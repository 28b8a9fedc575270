"""Transaction volume and risk by merchant, channel and country."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    expr,
    lit,
    shiftright,
    when,
)

from riskloom.analyses.totals import get_segment_totals
from riskloom.functions.exact import (
    average,
    cents,
    cents_to_dollars,
    to_report_decimal,
    percent,
    integer_divide,
)
from riskloom.functions.measures import (
    all_flagged,
    customer_count,
    one_if,
    all_not_null,
    row_count,
    total_cents,
    volume,
    weighted_sum,
)
from riskloom.functions.ordering import ascending, descending
from riskloom.operators.joins import (
    skew_safe_left_join,
    look_up,
    check_broadcastable,
    filter_by_keys,
)
from riskloom.operators.rows import (
    deduplicate_with_counts,
    combine_summaries,
    union_by_name,
)
from riskloom.operators.series import share_of_total, compute_rank_offsets
from riskloom.sources.storage import Workspace, materialize_temp
from riskloom.sources.warehouse import Source, Warehouse


def _yes_or_no(flag_column: str) -> Column:
    return when(col(flag_column) == 1, "Yes").otherwise("No")


def _aggregate_merchant_activity(warehouse: Warehouse) -> DataFrame:
    """Aggregate transactions by merchant, grouping those with no match in the dimension under a null key.

    Dimension keys are broadcast as a bitmap, which is compact when keys are dense. If it is too large to broadcast,
    transactions are aggregated before the join instead. Distinct customers of unmatched merchants are then counted
    separately, because one customer may have paid several of them.
    """
    transactions = warehouse.transactions
    additive_measures = {
        "transactions": row_count(),
        "flagged": F.sum("is_flagged"),
        "off_hours": F.sum("is_off_hours"),
        "cents": total_cents(),
        "amounts": count("amount_usd"),
    }
    measures = [
        customer_count().alias("unique_customer"),
        *[measure.alias(name) for name, measure in additive_measures.items()],
    ]
    word_index = shiftright("merchant_key", 6).alias("word")
    bit_index = "int(merchant_key & 63)"
    bitmap, is_broadcastable = check_broadcastable(
        warehouse.merchants.groupBy(word_index).agg(
            expr(f"bit_or(shiftleft(1L, {bit_index})) AS listed")
        )
    )
    if is_broadcastable:
        matched_key = expr(
            f"if(bit_get(listed, {bit_index}) = 1, merchant_key, NULL) AS merchant_key"
        )
        return (
            look_up(transactions.select("*", word_index), word=bitmap)
            .groupBy(matched_key)
            .agg(*measures)
        )

    dimension_keys = warehouse.merchants.selectExpr(
        "merchant_key", "merchant_key AS listed_key"
    ).distinct()
    merchant_totals = materialize_temp(
        transactions.groupBy("merchant_key")
        .agg(*measures)
        .join(dimension_keys, "merchant_key", "left")
    )
    unmatched = merchant_totals.filter("listed_key IS NULL")
    merchant_customers = transactions.select("merchant_key", "customer_key")
    unmatched_customer_count = filter_by_keys(
        merchant_customers, unmatched.select("merchant_key"), or_null=True
    ).agg(measures[0])
    unmatched_totals = combine_summaries(
        unmatched_customer_count,
        unmatched.agg(*[F.sum(name).alias(name) for name in additive_measures]),
    )
    return union_by_name(
        [
            merchant_totals.filter(all_not_null("listed_key")).drop("listed_key"),
            unmatched_totals.filter(all_not_null("transactions")),
        ]
    )


def merchant_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Rank merchants that have transactions by flagged count. Unknown merchants are grouped into one row.

    Both rates use integer division, so ``flagged_rate_pct`` is 100 if every transaction is flagged and 0 otherwise.
    """
    warehouse = Warehouse(spark, source)
    weight = coalesce("copies", lit(1))
    weighted_totals = {
        "total_transactions": weight * col("transactions"),
        "flagged_count": weight * col("flagged"),
        "off_hour_count": weight * col("off_hours"),
        "total_volume": cents_to_dollars(weight * col("cents")),
    }
    with Workspace(spark) as workspace:
        activity = _aggregate_merchant_activity(warehouse).withColumn(
            "avg_volume", average("cents", "amounts")
        )
        enriched = skew_safe_left_join(
            activity, deduplicate_with_counts(warehouse.merchants), "merchant_key"
        )
        merchants = workspace.hand_over(enriched.withColumns(weighted_totals))
    ranked = look_up(
        merchants,
        flagged_count=compute_rank_offsets(
            merchants, "flagged_count", descending("flagged_count")
        ),
    )
    return ranked.select(
        "merchant_key",
        "merchant_name",
        "merchant_category",
        _yes_or_no("is_shell_merchant").alias("is_shell_merchant"),
        "risk_rating",
        "country",
        "total_transactions",
        "unique_customer",
        "flagged_count",
        "total_volume",
        "avg_volume",
        to_report_decimal(integer_divide("flagged", "transactions") * 100).alias(
            "flagged_rate_pct"
        ),
        # A null flagged_count has no match in the join, so its offset defaults to 0 and it ranks first.
        expr("coalesce(rows_ahead, 0) + 1").alias("risk_rank"),
        "off_hour_count",
        to_report_decimal(integer_divide(col("off_hours") * 100, "transactions")).alias(
            "off_hours_pct"
        ),
    ).orderBy(ascending("risk_rank", "merchant_key"))


def shell_merchant_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payments to shell merchants by transaction country and channel, sorted by volume descending.

    Shows the routes used to move funds out. Shell merchants with the same name, category and country are grouped
    together regardless of merchant key.
    """
    warehouse = Warehouse(spark, source)
    shell_merchants = warehouse.merchants.filter("is_shell_merchant = 1").selectExpr(
        "merchant_key",
        "merchant_name",
        "merchant_category",
        "country AS merchant_country",
    )
    locations = warehouse.locations.selectExpr(
        "location_key", "country AS transaction_country", "is_high_risk_country"
    )
    payments = look_up(
        warehouse.transactions.select(
            "merchant_key", "location_key", "customer_key", "channel", "amount_usd"
        ),
        merchant_key=deduplicate_with_counts(shell_merchants),
        location_key=deduplicate_with_counts(locations).withColumnRenamed(
            "copies", "place_copies"
        ),
    ).filter(all_not_null("copies"))
    group_columns = [*shell_merchants.columns[1:], *locations.columns[1:], "channel"]
    flows = (
        payments.withColumn("copies", expr("copies * coalesce(place_copies, 1)"))
        .groupBy(group_columns)
        .agg(
            weighted_sum().alias("total_transactions"),
            customer_count().alias("unique_customer"),
            cents_to_dollars(weighted_sum(cents())).alias("total_volume"),
            average(
                weighted_sum(cents()), weighted_sum(one_if(all_not_null("amount_usd")))
            ).alias("avg_volume"),
        )
    )
    report = flows.withColumn(
        "is_high_risk_country", _yes_or_no("is_high_risk_country")
    )
    return report.orderBy(descending("total_volume"), *ascending(*group_columns))


def channel_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize flagged count, flagged volume and off-hours activity per channel, sorted by flagged volume descending.

    Comparing the count and volume rates distinguishes frequent, low-value fraud from rare, high-value fraud.
    """
    channels = get_segment_totals(Warehouse(spark, source), "channel").select(
        "channel",
        col("customers").alias("unique_customer"),
        col("transactions").alias("total_transactions"),
        col("flagged").alias("total_flagged"),
        percent("flagged", "transactions").alias("flagged_pct"),
        cents_to_dollars("cents").alias("total_volume"),
        cents_to_dollars("flagged_cents").alias("flagged_volume"),
        percent(cents_to_dollars("flagged_cents"), cents_to_dollars("cents")).alias(
            "flagged_volume_pct"
        ),
        average("cents", "amounts").alias("avg_volume"),
        col("off_hours").alias("off_hour_count"),
    )
    return channels.orderBy(descending("flagged_volume"), *ascending("channel"))


def country_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize flagged rate and volume share per transaction country, sorted by flagged rate descending.

    A country whose locations have different high-risk flags gets one row per flag value.
    """
    countries = get_segment_totals(Warehouse(spark, source), "country").select(
        "country",
        "is_high_risk_country",
        col("transactions").alias("total_transactions"),
        col("customers").alias("unique_customer"),
        col("flagged").alias("flagged_count"),
        percent("flagged", "transactions").alias("flagged_pct"),
        cents_to_dollars("cents").alias("total_volume"),
    )
    report = countries.withColumns(
        {
            "is_high_risk_country": _yes_or_no("is_high_risk_country"),
            "total_volume_pct": share_of_total("total_volume"),
        }
    )
    return report.orderBy(descending("flagged_pct"), *ascending("country"))


def fully_flagged_countries(warehouse: Warehouse) -> DataFrame:
    """Return totals for countries where every transaction at a high-risk location is flagged.

    Countries with no transactions at high-risk locations are excluded.
    """
    high_risk_locations = warehouse.locations.filter(
        "is_high_risk_country = 1 AND country IS NOT NULL"
    )
    location_totals = warehouse.transactions.groupBy("location_key").agg(
        row_count().alias("transactions"),
        total_cents().alias("cents"),
        all_flagged().alias("all_flagged"),
    )
    countries = (
        location_totals.join(
            high_risk_locations.select("location_key", "country").distinct(),
            "location_key",
        )
        .groupBy("country")
        .agg(
            F.sum("transactions").alias("total_transactions"),
            cents_to_dollars(F.sum("cents")).alias("total_volume"),
            every("all_flagged").alias("all_flagged"),
        )
    )
    return countries.filter("all_flagged").drop("all_flagged")


def high_risk_country_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return fully flagged high-risk countries with their individual and combined shares of portfolio volume.

    No legitimate activity was observed in these countries, so this is the volume that blocking them would have stopped.
    """
    warehouse = Warehouse(spark, source)
    countries = fully_flagged_countries(warehouse).withColumns(
        {
            "portfolio_volume": warehouse.transactions.agg(volume()).scalar(),
            "combined_volume": to_report_decimal(
                F.sum("total_volume").over(Window.partitionBy())
            ),
        }
    )
    return countries.select(
        "country",
        "total_transactions",
        "total_volume",
        percent("total_volume", "portfolio_volume").alias("portfolio_pct"),
        "combined_volume",
        percent("combined_volume", "portfolio_volume").alias("combined_pct"),
    )
