"""Whole runs: the full investigation, before or after corrections, and the way from raw exports to the figures."""

from collections import ChainMap
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from riskloom.analyses import (
    accounts,
    anomalies,
    baseline,
    executive,
    exposure,
    profiling,
    segments,
    velocity,
)
from riskloom.analyses.totals import SEGMENTS, segment_totals
from riskloom.etl.corrections import FACT_TABLE, transactions_upsert
from riskloom.etl.curated import transactions_dedup
from riskloom.etl.loading import warehouse_reload
from riskloom.operators.rows import literal_rows, union_by_name
from riskloom.scoring import watchlist
from riskloom.session import run_concurrently
from riskloom.sources.schemas import WAREHOUSE_TABLES
from riskloom.sources.storage import Location, Workspace, replace_table, table_path
from riskloom.sources.warehouse import Source, Warehouse

# The analyses of the investigation, by deliverable.
DELIVERABLES = {
    1: (
        baseline.portfolio_stats,
        baseline.channel_share,
        baseline.kyc_distribution,
        baseline.monthly_trend,
        baseline.country_monthly_trend,
    ),
    2: (
        velocity.rapid_transactions,
        anomalies.time_window_activity,
        anomalies.zscore_outliers,
        anomalies.daily_spikes,
    ),
    3: (profiling.behaviour_shift, profiling.high_risk_foreign),
    4: (
        segments.merchant_risk,
        segments.shell_merchant_flows,
        segments.channel_risk,
        segments.country_risk,
    ),
    5: (watchlist.customer_watchlist, watchlist.tier_summary),
    6: (
        executive.fraud_summary,
        exposure.fraud_type_impact,
        exposure.monthly_fraud_exposure,
        accounts.account_actions,
        executive.executive_dashboard,
    ),
}

WORKING_TABLE_JOBS = (
    *DELIVERABLES[5],
    executive.fraud_summary,
    executive.executive_dashboard,
)
# What several analyses start from, and is therefore computed once.
SHARED_VIEWS = ("segment_totals", "daily_totals", "flagged")
WATCHLIST_VIEW = "working_customer_watchlist"
SUMMARY_VIEW = "working_fraud_summary"


def _score_results(warehouse: Warehouse, workspace: Workspace) -> dict[str, DataFrame]:
    """The two results that share one working copy of the watchlist."""
    scores = workspace.keep_as(
        WATCHLIST_VIEW, watchlist.build_ranked_watchlist(warehouse, workspace)
    )
    return {
        "customer_watchlist": watchlist.sort_watchlist(scores),
        "tier_summary": watchlist.summarize_tiers(scores),
    }


def _summary_results(
    warehouse: Warehouse, workspace: Workspace
) -> dict[str, DataFrame]:
    """The two results that share one working copy of the fraud summary."""
    summary = workspace.keep_as(
        SUMMARY_VIEW, executive.summarize_fraud(warehouse.transactions)
    )
    return {
        "fraud_summary": summary,
        "executive_dashboard": executive.build_dashboard_rows(warehouse, summary),
    }


def fraud_report_run(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Run the whole investigation, write each of its 22 results as a table, and list their sizes.

    Independent results are computed side by side. Every table is replaced whole, so running again after a stop
    completes the report and repeats no row. The list is stored last, as ``report_contents``.
    """
    warehouse = Warehouse(spark, source)
    folder = warehouse.output_folder(output)
    numbered = [
        (analysis, number)
        for number, analyses in DELIVERABLES.items()
        for analysis in analyses
    ]

    def alone(analysis: Callable[..., DataFrame]) -> dict[str, DataFrame]:
        return {analysis.__name__: analysis(spark, warehouse)}

    def write(step: Callable[[], dict[str, DataFrame]]) -> dict[str, int]:
        return {
            name: replace_table(rows, folder, name).count()
            for name, rows in step().items()
        }

    with Workspace(spark) as workspace:
        warehouse.segment_totals = segment_totals(warehouse, *SEGMENTS)
        run_concurrently(
            spark, lambda view: warehouse.store(workspace, view), SHARED_VIEWS
        )
        steps = [
            partial(shared, warehouse, workspace)
            for shared in (_score_results, _summary_results)
        ]
        steps += [
            partial(alone, analysis)
            for analysis, _ in numbered
            if analysis not in WORKING_TABLE_JOBS
        ]
        sizes = ChainMap(*run_concurrently(spark, write, steps))

    contents = [
        (analysis.__name__, number, sizes[analysis.__name__])
        for analysis, number in numbered
    ]
    listed = literal_rows(
        spark, contents, "analysis string, deliverable int, row_count bigint"
    )
    return replace_table(listed.coalesce(1), folder, "report_contents")


def _format_section(rows: DataFrame, section: str, item: str, value: str) -> DataFrame:
    return rows.selectExpr(
        f"'{section}' AS section", f"{item} AS item", f"string({value}) AS value"
    )


def maintained_report_run(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    corrections: Location | None = None,
) -> DataFrame:
    """Apply the corrections, then remove copies and resends, and run the whole investigation on what is left.

    The order matters: a correction that withdraws a transaction leaves its resend under another key in force. The
    feed is read from the folder ``corrections``, or else from the source.

    ``output`` receives three folders. ``corrected`` and ``clean`` each hold a fact table that can be laid over the
    source of any job, and ``report`` holds the 22 results. ``corrected`` is copied from the source by the first run,
    and later runs merge only new corrections into it. The returned ``run_summary`` has the fact rows after each
    stage, the size of each result, the dashboard and the customers per tier.
    """
    warehouse = Warehouse(spark, source)
    folder = warehouse.output_folder(output)
    feed = Warehouse(spark, corrections or source)
    parts = (f"{folder}/corrected", f"{folder}/clean", f"{folder}/report")
    corrected, clean, report = map(warehouse.output_folder, parts)
    tables = {name: warehouse.table(name) for name in WAREHOUSE_TABLES}
    with Workspace(spark):
        stages = {
            "loaded": warehouse.transactions,
            "corrected": transactions_upsert(
                spark, tables | {"transaction_updates": feed.updates}, corrected
            ),
            "deduplicated": transactions_dedup(spark, corrected, clean),
        }
        contents = fraud_report_run(
            spark, tables | {FACT_TABLE: stages["deduplicated"]}, report
        )

    sections = [
        *(
            _format_section(rows, "rows", f"'{stage}'", "count(*)")
            for stage, rows in stages.items()
        ),
        _format_section(contents, "report", "analysis", "row_count"),
        _format_section(
            spark.read.parquet(table_path(report, "executive_dashboard")),
            "dashboard",
            "metric",
            "value",
        ),
        _format_section(
            spark.read.parquet(table_path(report, "tier_summary")),
            "tiers",
            "risk_tier",
            "customer_count",
        ),
    ]
    return replace_table(union_by_name(sections).coalesce(1), folder, "run_summary")


def csv_to_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Go from raw CSV exports to the executive figures and the number of customers in each risk tier.

    ``output`` receives the loaded ``warehouse``, the ``customer_watchlist`` and the returned ``report_figures``.
    The figures come from the tables as they were written, so a rejected file is missing from them too.
    """
    folder = Warehouse(spark, source).output_folder(output)
    loaded = f"{folder}/warehouse"
    warehouse_reload(spark, source, loaded)
    tiers = watchlist.summarize_tiers(
        watchlist.customer_watchlist(spark, loaded, folder)
    ).select(
        concat(lit("CUSTOMERS IN TIER "), "risk_tier").alias("metric"),
        col("customer_count").cast("string").alias("value"),
    )
    figures = executive.executive_dashboard(spark, loaded).unionByName(tiers)
    return replace_table(figures.coalesce(1), folder, "report_figures")
