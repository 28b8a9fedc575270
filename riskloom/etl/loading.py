"""Load the warehouse from CSV exports. Each file is all-or-nothing: one invalid line rejects the whole file.

The jobs read exports as tables of lines, which :class:`riskloom.sources.csv_files.CsvExports` builds from files.
The first pass finds invalid files and the second parses the rest, so a file never has to fit in one partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from riskloom.functions.measures import all_not_null
from riskloom.functions.text import count_occurrences
from riskloom.operators.joins import look_up
from riskloom.operators.rows import union_by_name
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import CsvExports
from riskloom.sources.csv_format import is_data_line, parse_valid_lines, validate_lines
from riskloom.sources.csv_records import MultilineCsvExports
from riskloom.sources.schemas import EXPORT_FEEDS, WAREHOUSE_TABLES
from riskloom.sources.storage import Location, Workspace, replace_table
from riskloom.sources.warehouse import Source, Warehouse

REJECT_COLUMNS = (
    "target_table",
    "file_name",
    "line_id",
    "line_no",
    "reason",
    "column_name",
    "line_text",
)


def _union_export_lines(exports: Warehouse) -> DataFrame:
    return union_by_name(map(exports.table, EXPORT_FEEDS))


def get_data_lines(lines: DataFrame, table: str) -> DataFrame:
    """Return the export lines for one target table, excluding headers."""
    return lines.filter((col("target_table") == table) & is_data_line())


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed :func:`riskloom.sources.csv_format.validate_lines`, in the quarantine schema."""
    return (
        validated_lines.filter(all_not_null("fault"))
        .select("*", "fault.*")
        .select(*REJECT_COLUMNS)
    )


def _compute_file_outcomes(lines: DataFrame, *extra: Column) -> DataFrame:
    file_stats = (
        validate_lines(lines)
        .groupBy("target_table", "file_name")
        .agg(
            count_if(is_data_line()).alias("data_lines"),
            count("fault").alias("bad_lines"),
            F.min(when(all_not_null("fault"), col("line_no"))).alias("first_bad_line"),
            *extra,
        )
    )
    return file_stats.selectExpr(
        "*",
        "if(bad_lines = 0, 'loaded', 'rejected') AS outcome",
        "if(bad_lines = 0, data_lines, 0) AS rows_loaded",
    )


def _get_loadable_rows(
    lines: DataFrame, table: str, outcomes: DataFrame, *kept: str
) -> DataFrame:
    rejected_files = (
        outcomes.filter(col("target_table") == table)
        .filter("bad_lines > 0")
        .select("file_name")
    )
    data_lines = get_data_lines(lines, table).select("file_name", "line_text", *kept)
    return parse_valid_lines(
        look_up(data_lines, how="left_anti", file_name=rejected_files), table, *kept
    )


def _replace_tables(lines: DataFrame, outcomes: DataFrame, folder: str) -> None:
    def reload_table(table: str) -> None:
        replace_table(_get_loadable_rows(lines, table, outcomes), folder, table)

    run_concurrently(lines.sparkSession, reload_table, WAREHOUSE_TABLES)


def warehouse_reload(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Rebuild the six warehouse tables in ``output`` from their exports, and report each file's outcome.

    All files are validated before any table is modified. Each table is then overwritten by a single Spark write,
    whose rows become visible on commit. The report is written last, as ``load_report``. ``output`` can then serve
    as the source of any analysis.
    """
    exports = Warehouse(spark, source)
    folder = exports.output_folder(output)
    lines = _union_export_lines(exports)
    with Workspace(spark) as workspace:
        outcomes = workspace.keep(_compute_file_outcomes(lines))
        _replace_tables(lines, outcomes, folder)
        return replace_table(outcomes, folder, "load_report")


def reload_multiline_files(
    spark: SparkSession,
    files: Location,
    output: Location | None = None,
    *,
    line_end: str = "\n"
) -> DataFrame:
    """Like :func:`warehouse_reload`, but for a folder of CSV ``files`` with multiline quoted fields.

    Line breaks are preserved in the loaded text. For each file, the report gives the record count, the number of
    line feeds loaded into the table, and the line number on which the first invalid record starts.
    """
    folder = Warehouse(spark, files).output_folder(output)
    with Workspace(spark) as workspace:
        records = _union_export_lines(
            Warehouse(spark, MultilineCsvExports(spark, files, line_end))
        )
        line_breaks = F.sum(
            when(is_data_line(), count_occurrences("line_text", "\n")).otherwise(0)
        )
        outcomes = workspace.keep(
            _compute_file_outcomes(records, line_breaks.alias("line_breaks"))
        )
        _replace_tables(records, outcomes, folder)
        report = outcomes.selectExpr(
            "target_table",
            "file_name",
            "data_lines AS data_records",
            "bad_lines AS bad_records",
            "first_bad_line",
            "rows_loaded",
            "if(bad_lines = 0, line_breaks, 0) AS line_breaks_loaded",
        )
        return replace_table(report, folder, "load_report")


def load_rejects(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write every invalid export line, unchanged and with its rejection reason, to the ``quarantine`` table."""
    exports = Warehouse(spark, source)
    return replace_table(
        get_rejected_lines(validate_lines(_union_export_lines(exports))),
        exports.output_folder(output),
        "quarantine",
    )


def load_table(
    spark: SparkSession, source: Source, table: str, output: Location | None = None
) -> DataFrame:
    """Overwrite one table with the rows of its valid export files, keeping each row's source ``line_id``."""
    if isinstance(source, CsvExports):
        source.require([table])
    exports = Warehouse(spark, source)
    feed_by_table = {
        name: feed for feed, tables in EXPORT_FEEDS.items() for name in tables
    }
    folder = exports.output_folder(output)
    lines = get_data_lines(exports.table(feed_by_table[table]), table)
    with Workspace(spark) as workspace:
        outcomes = workspace.keep(_compute_file_outcomes(lines))
        return replace_table(
            _get_loadable_rows(lines, table, outcomes, "line_id"), folder, table
        )


def load_transactions(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Load the transaction exports into a typed fact table, without cleaning or deduplication."""
    return load_table(spark, source, "fact_transactions", output)


def load_customers(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Load the customer exports into a typed table, preserving names, quotes and non-Latin text."""
    return load_table(spark, source, "dim_customer", output)


def load_accounts(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Load the account exports into a typed table with exact balances and limits."""
    return load_table(spark, source, "dim_account", output)


def load_merchants(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Load the merchant exports into a typed table, including the shell company flags used by the risk score."""
    return load_table(spark, source, "dim_merchant", output)
