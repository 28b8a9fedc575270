"""Executive reporting: overall fraud exposure, the dashboard and headline KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    element_at,
    format_number,
    lit,
)

from riskloom import policy
from riskloom.analyses.accounts import get_accounts_to_freeze
from riskloom.analyses.segments import fully_flagged_countries
from riskloom.functions.exact import average, percent
from riskloom.functions.measures import (
    all_flagged,
    flagged_cents,
    flagged_volume,
    row_count,
    volume,
)
from riskloom.operators.rows import combine_summaries, union_by_name, top_rows
from riskloom.sources.storage import Location, replace_table, table_path
from riskloom.sources.warehouse import Source, Warehouse

SUMMARY_TABLE = "fraud_summary"


def summarize_fraud(transactions: DataFrame) -> DataFrame:
    """Return one row with the count, rate and volume of flagged transactions."""
    return transactions.agg(
        row_count().alias("total_transaction"),
        F.sum("is_flagged").alias("flagged_txns"),
        percent(F.sum("is_flagged"), row_count()).alias("flagged_pct"),
        volume().alias("total_volume"),
        flagged_volume().alias("flagged_volume"),
        percent(flagged_volume(), volume()).alias("flagged_volume_pct"),
        average(F.sum(flagged_cents()), count(flagged_cents())).alias(
            "flagged_amount_avg"
        ),
    )


def fraud_summary(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write the portfolio's overall fraud count, rate and exposure to the ``fraud_summary`` table.

    All transactions are included, regardless of status. Flagged amounts are null, not 0, when there are none.
    """
    warehouse = Warehouse(spark, source)
    return replace_table(
        summarize_fraud(warehouse.transactions),
        warehouse.output_folder(output),
        SUMMARY_TABLE,
    )


def _get_top_value(flagged: DataFrame, column_name: str, measure: Column) -> DataFrame:
    top_row = top_rows(
        flagged.groupBy(column_name).agg(measure.alias("measure")), "measure", 1
    )
    return top_row.select(
        lit(column_name).alias("item"), col(column_name).alias("value")
    )


def build_dashboard_rows(warehouse: Warehouse, summary: DataFrame) -> DataFrame:
    """Build the dashboard's (metric, value) rows from the warehouse and its :func:`summarize_fraud` row."""
    formatted = summary.select(
        col("total_transaction").cast("string").alias("transactions"),
        # Round first, because format_number uses half-even rounding.
        concat(lit("$"), format_number(F.round("flagged_volume"), 0)).alias("exposure"),
        concat(col("flagged_pct").cast("string"), lit("%")).alias("rate"),
    )
    items = union_by_name(
        [
            formatted.unpivot([], formatted.columns, "item", "value"),
            _get_top_value(warehouse.flagged, "channel", row_count()),
            _get_top_value(warehouse.flagged, "fraud_type", volume()),
            get_accounts_to_freeze(warehouse.transactions).selectExpr(
                "'freezes' AS item", "string(count(*)) AS value"
            ),
        ]
    )
    position = array_position(lit(list(policy.DASHBOARD_METRICS)), col("item")).cast(
        "int"
    )
    metric = element_at(lit(list(policy.DASHBOARD_METRICS.values())), position)
    return (
        items.repartition(1)
        .sortWithinPartitions(position)
        .select(metric.alias("metric"), "value")
    )


def executive_dashboard(
    spark: SparkSession, source: Source, *, summary: Location | None = None
) -> DataFrame:
    """Return six fraud metrics as labelled strings. The two "highest risk" rows are omitted when nothing is flagged.

    If ``summary`` is given, the count, exposure and rate are read from the fraud summary table in that directory.
    """
    warehouse = Warehouse(spark, source)
    if summary:
        return build_dashboard_rows(
            warehouse, spark.read.parquet(table_path(summary, SUMMARY_TABLE))
        )
    return build_dashboard_rows(warehouse, summarize_fraud(warehouse.transactions))


def headline_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report's nine headline KPIs as a single row of numeric values.

    These cover total and flagged transaction counts and volumes, the flagged percentages, the number of accounts
    meeting the dashboard's freeze rule, and the numbers of fully flagged shell merchants and high-risk countries.
    """
    warehouse = Warehouse(spark, source)
    transactions = warehouse.transactions
    merchants = transactions.groupBy("merchant_key").agg(
        all_flagged().alias("all_flagged")
    )
    fully_flagged_shells = merchants.filter("all_flagged").join(
        warehouse.shell_merchants, "merchant_key"
    )
    return combine_summaries(
        summarize_fraud(transactions).selectExpr(
            "total_transaction AS total_transactions",
            "flagged_txns AS flagged_transactions",
            "total_volume",
            "flagged_volume AS fraud_volume",
            "flagged_volume_pct AS exposed_pct",
            "flagged_pct AS fraud_rate_pct",
        ),
        get_accounts_to_freeze(transactions).agg(row_count().alias("freeze_accounts")),
        fully_flagged_shells.agg(row_count().alias("fully_flagged_shell_merchants")),
        fully_flagged_countries(warehouse).agg(
            row_count().alias("fully_flagged_countries")
        ),
    )
