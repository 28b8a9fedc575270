"""The compliance pack: customers are scored once, and every list and check is then made from the stored scores."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from riskloom import policy
from riskloom.analyses.executive import (
    SUMMARY_TABLE,
    executive_dashboard,
    fraud_summary,
)
from riskloom.functions.exact import to_report_decimal, zero_if_null
from riskloom.functions.measures import row_count
from riskloom.models.supervised import learned_score_weights
from riskloom.operators.rows import union_by_name
from riskloom.scoring.cases import (
    customer_case_files,
    freeze_candidates,
    freeze_rule_comparison,
)
from riskloom.scoring.signals import WATCHLIST_TABLE
from riskloom.scoring.watchlist import (
    customer_watchlist,
    score_backtest,
    tier_summary,
    tier_volume_share,
)
from riskloom.session import run_concurrently
from riskloom.sources.storage import Location, Workspace, replace_table, table_path
from riskloom.sources.warehouse import Source, Warehouse

# What is added up over each result's rows, so that a recipient can tell that its copy is whole.
CONTROL_TOTAL_COLUMNS = {
    "customer_watchlist": "total_risk_score",
    "fraud_summary": "flagged_volume",
    "tier_summary": "customer_count",
    "tier_volume_share": "total_volume",
    "freeze_candidates": "total_risk_score",
    "freeze_rule_comparison": "int(by_dashboard) + int(by_action_list) + int(by_tier)",
    "customer_case_files": "flagged_amount",
    "score_backtest": "true_positives",
    "learned_score_weights": "examples",
    "executive_dashboard": f"bigint(if(metric = '{policy.DASHBOARD_METRICS['freezes']}', value, NULL))",
}

WATCHLIST_JOBS = (
    learned_score_weights,
    freeze_rule_comparison,
    freeze_candidates,
    tier_volume_share,
    tier_summary,
    score_backtest,
)


def _read_stored_table(spark: SparkSession, stored: Location, name: str) -> DataFrame:
    try:
        return spark.read.parquet(table_path(stored, name))
    except AnalysisException as error:
        raise FileNotFoundError(
            f"{stored} holds no {name}. Run stage 1 first."
        ) from error


def _write_pack(
    warehouse: Warehouse, stored: Location, folder: str
) -> dict[str, DataFrame]:
    spark = warehouse.spark

    def as_table(job, **options) -> DataFrame:
        return replace_table(job(spark, warehouse, **options), folder, job.__name__)

    steps = {
        "customer_case_files": partial(
            customer_case_files, spark, warehouse, folder, watchlist=stored
        )
    }
    steps |= {
        job.__name__: partial(as_table, job, watchlist=stored) for job in WATCHLIST_JOBS
    }
    steps["executive_dashboard"] = partial(
        as_table, executive_dashboard, summary=stored
    )
    with Workspace(spark):
        return dict(
            zip(
                steps,
                run_concurrently(spark, lambda step: step(), steps.values()),
                strict=True,
            )
        )


def _compute_control_totals(name: str, stage: int, written: DataFrame) -> DataFrame:
    total = to_report_decimal(
        zero_if_null(F.sum(expr(CONTROL_TOTAL_COLUMNS[name])))
    ).alias("control_total")
    return written.agg(
        lit(name).alias("result"),
        lit(stage).alias("stage"),
        row_count().alias("row_count"),
        total,
    )


def compliance_pack_run(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    stored: Location | None = None,
    first_stage: int = 1,
) -> DataFrame:
    """Score customers once, then write the freeze lists, case files, score checks and dashboard, with control totals.

    Stage 1 replaces the watchlist and the fraud summary in the folder ``stored``, which is ``output`` unless given.
    Stage 2 takes all scores, tiers and summary figures from there, and replaces its eight results in ``output``.
    With ``first_stage=2`` it runs alone, and writes nothing if a stored table is missing. The size and control total
    of all ten results are read back from what was written, and stored last, as ``control_totals``.
    """
    if first_stage not in (1, 2):
        raise ValueError(f"first_stage must be 1 or 2, not {first_stage}.")
    warehouse = Warehouse(spark, source)
    folder = warehouse.output_folder(output)
    stored = stored or folder
    if first_stage == 1:
        run_concurrently(
            spark,
            lambda job: job(spark, warehouse, stored),
            (customer_watchlist, fraud_summary),
        )
    scores = {
        name: _read_stored_table(spark, stored, name)
        for name in (WATCHLIST_TABLE, SUMMARY_TABLE)
    }
    stages = {1: scores, 2: _write_pack(warehouse, stored, folder)}
    controls = [
        _compute_control_totals(name, stage, rows)
        for stage, results in stages.items()
        for name, rows in results.items()
    ]
    return replace_table(union_by_name(controls).coalesce(1), folder, "control_totals")
