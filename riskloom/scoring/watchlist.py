"""The customer watchlist, with its tier summaries, monthly history and backtest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
)

from riskloom.functions.exact import cents_to_dollars, zero_if_null, percent, ratio
from riskloom.functions.measures import all_not_null, row_count, total_cents
from riskloom.functions.ordering import ascending, descending
from riskloom.operators.joins import look_up
from riskloom.operators.series import share_of_total, compute_rank_offsets
from riskloom.policy import SCORECARD, TIER_DISPLAY_ORDER, Scorecard
from riskloom.scoring.signals import (
    COUNTERS,
    WATCHLIST_TABLE,
    aggregate_activity,
    customer_scores,
    get_highest_scores,
    get_scored_customers,
    with_highest_score,
)
from riskloom.sources.storage import Location, Workspace, replace_table
from riskloom.sources.warehouse import Source, Warehouse


def build_ranked_watchlist(
    warehouse: Warehouse, workspace: Workspace, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Return scored customers with their risk percentile. The result is only valid while ``workspace`` is open."""
    scored = workspace.keep(get_scored_customers(warehouse, scorecard))
    percentiles = compute_rank_offsets(
        scored, "total_risk_score", asc("total_risk_score")
    ).select(
        "total_risk_score",
        zero_if_null(percent("rows_ahead", col("all_rows") - 1)).alias(
            "risk_percentile"
        ),
    )
    return look_up(scored, total_risk_score=percentiles).selectExpr(
        *scored.columns, "risk_percentile"
    )


def sort_watchlist(watchlist: DataFrame) -> DataFrame:
    """Sort the watchlist by descending risk score, then by customer key."""
    return watchlist.orderBy(descending("total_risk_score"), *ascending("customer_key"))


def customer_watchlist(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Score every transacting customer out of 100 and write the watchlist with risk tiers and percentiles.

    The five fraud signals are off-hours activity, spend growth, payments to shell merchants, payments in high-risk
    countries and KYC status. The ``customer_watchlist`` table in ``output`` is overwritten.
    Pass that directory as ``watchlist`` to downstream jobs to reuse the scores.
    """
    warehouse = Warehouse(spark, source)
    output_dir = warehouse.output_folder(output)
    with Workspace(spark) as workspace:
        watchlist = replace_table(
            build_ranked_watchlist(warehouse, workspace, scorecard),
            output_dir,
            WATCHLIST_TABLE,
        )
    return sort_watchlist(watchlist)


def summarize_tiers(watchlist: DataFrame) -> DataFrame:
    """Return the customer count, customer share and score statistics for each risk tier."""
    tier_stats = watchlist.groupBy("risk_tier").agg(
        row_count().alias("customer_count"),
        ratio(F.sum("total_risk_score"), row_count()).alias("avg_risk_score"),
        F.min("total_risk_score").alias("min_risk_score"),
        F.max("total_risk_score").alias("max_risk_score"),
    )
    return tier_stats.select(
        "risk_tier",
        "customer_count",
        share_of_total("customer_count").alias("customer_pct"),
        "avg_risk_score",
        "min_risk_score",
        "max_risk_score",
    ).orderBy(array_position(lit(list(TIER_DISPLAY_ORDER)), col("risk_tier")))


def tier_summary(
    spark: SparkSession,
    source: Source,
    *,
    scorecard: Scorecard = SCORECARD,
    watchlist: Location | None = None
) -> DataFrame:
    """Summarise the customer watchlist by risk tier.

    Used to estimate the investigation workload per tier. Scores are read from the ``watchlist`` directory, if given.
    """
    return summarize_tiers(
        get_scored_customers(Warehouse(spark, source), scorecard, watchlist)
    )


def tier_volume_share(
    spark: SparkSession,
    source: Source,
    *,
    scorecard: Scorecard = SCORECARD,
    watchlist: Location | None = None
) -> DataFrame:
    """Return each risk tier's share of the portfolio's transaction volume.

    A small tier can account for much of the volume. Each customer is counted once, in their highest tier. Tiers are
    read from the ``watchlist`` directory, if given; customers missing from it only count towards the portfolio total.
    """
    warehouse = Warehouse(spark, source)
    total_spend = total_cents().alias("cents")
    if watchlist:
        volumes = warehouse.transactions.groupBy(
            col("customer_key").alias("spender")
        ).agg(total_spend)
        scores = get_highest_scores(get_scored_customers(warehouse, stored=watchlist))
        customers = scores.join(volumes, expr("customer_key <=> spender"), "full")
    else:
        counters = aggregate_activity(
            warehouse, warehouse.transactions, scorecard, extra=[total_spend]
        )
        customers = with_highest_score(warehouse, counters, scorecard)
    tier_totals = customers.groupBy("risk_tier").agg(
        row_count().alias("customer_count"),
        cents_to_dollars(F.sum("cents")).alias("total_volume"),
    )
    return tier_totals.withColumn(
        "portfolio_pct", share_of_total("total_volume")
    ).filter(all_not_null("risk_tier"))


def watchlist_history(
    spark: SparkSession, source: Source, *, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Return each customer's score and tier as of every month end, to track tier changes.

    Transactions are aggregated once, by month. Running totals give the score for each of a customer's active months,
    and that score is forward-filled until their next active month.
    """
    warehouse = Warehouse(spark, source)
    dated_txns = warehouse.transactions.filter(all_not_null("transaction_date"))
    month_end = last_day("transaction_date").alias("month_end")
    monthly = aggregate_activity(
        warehouse,
        dated_txns.filter(all_not_null("customer_key")),
        scorecard,
        also_by=[month_end],
    )

    customer_window = Window.partitionBy("customer_key").orderBy("month_end")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = monthly.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in COUNTERS}
    )
    active_months = with_highest_score(warehouse, running_totals, scorecard).select(
        "customer_key",
        "month_end",
        "total_risk_score",
        "risk_tier",
        lag("risk_tier").over(customer_window).alias("earlier_tier"),
        lead("month_end").over(customer_window).alias("next_active"),
    )

    calendar = (
        dated_txns.select("transaction_date")
        .distinct()
        .agg(collect_set(last_day("transaction_date")))
    )
    as_of_dates = expr(
        "filter(month_ends, day -> day >= month_end AND (next_active IS NULL OR day < next_active))"
    )
    history = active_months.withColumn("month_ends", calendar.scalar()).withColumn(
        "as_of_date", explode(as_of_dates)
    )
    return history.selectExpr(
        "as_of_date",
        "customer_key",
        "total_risk_score",
        "risk_tier",
        "if(as_of_date = month_end, earlier_tier, risk_tier) AS previous_tier",
    )


def tier_migration(
    spark: SparkSession, source: Source, *, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Count monthly customer transitions between risk tiers, to measure score stability.

    ``moved_pct`` is the transition's share of the customers who started the month in ``previous_tier``, which is null
    in the month of a customer's first transaction.
    """
    history = watchlist_history(spark, source, scorecard=scorecard)
    transitions = history.groupBy("as_of_date", "previous_tier", "risk_tier").agg(
        row_count().alias("customers")
    )
    previous_tier_total = F.sum("customers").over(
        Window.partitionBy("as_of_date", "previous_tier")
    )
    return transitions.withColumn(
        "moved_pct", percent("customers", previous_tier_total)
    )


def score_backtest(
    spark: SparkSession,
    source: Source,
    *,
    scorecard: Scorecard = SCORECARD,
    watchlist: Location | None = None
) -> DataFrame:
    """Compute the score's precision and recall against known fraud targets at every possible alert threshold.

    Used to calibrate the tier thresholds. Each labelled customer is counted once, with their highest score.
    Scores are read from the ``watchlist`` directory, if given.
    """
    warehouse = Warehouse(spark, source)
    counts_by_score = (
        customer_scores(warehouse, scorecard, watchlist)
        .join(
            warehouse.fraud_targets.filter(all_not_null("is_fraud_target")),
            "customer_key",
        )
        .groupBy(col("total_risk_score").alias("threshold"))
        .agg(row_count().alias("customers"), F.sum("is_fraud_target").alias("targets"))
    )
    threshold_window = Window.orderBy(desc("threshold"))
    cumulative_counts = counts_by_score.select(
        "threshold",
        F.sum("customers").over(threshold_window).alias("alerted"),
        F.sum("targets").over(threshold_window).alias("true_positives"),
        F.sum("targets").over(Window.partitionBy()).alias("all_targets"),
    )
    return cumulative_counts.select(
        "threshold",
        "alerted",
        "true_positives",
        expr("alerted - true_positives AS false_positives"),
        expr("all_targets - true_positives AS missed"),
        percent("true_positives", "alerted").alias("precision_pct"),
        percent("true_positives", "all_targets").alias("recall_pct"),
    ).orderBy("threshold")
