"""Transaction version history (SCD Type 2) built from the corrections feed, and point-in-time reads of it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from riskloom.etl.corrections import NOT_DELETED
from riskloom.functions.exact import to_wide_decimal
from riskloom.functions.measures import all_not_null
from riskloom.operators.joins import look_up
from riskloom.operators.rows import union_by_name
from riskloom.operators.timeline import TimelinePartitioner
from riskloom.sources.schemas import TRANSACTION_COLUMNS
from riskloom.sources.storage import Location, Workspace, replace_table, table_path
from riskloom.sources.warehouse import Source, Warehouse

VERSION_TABLE = "transaction_versions"


def _build_original_versions(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    first_received = updates.groupBy("transaction_key").agg(
        F.min("received_at").alias("valid_to")
    )
    return look_up(transactions, transaction_key=first_received)


def _build_corrected_versions(updates: DataFrame) -> DataFrame:
    """Build versions from updates, ordered by descending id per key so that superseding updates come first."""
    newest_first = updates.withColumn("micros", -to_wide_decimal("update_id"))
    with_valid_to = TimelinePartitioner(newest_first, "transaction_key").with_earlier(
        newest_first.distinct(), {"valid_to": (F.min, col("received_at"))}
    )
    effective_updates = with_valid_to.filter(NOT_DELETED).filter(
        "valid_to IS NULL OR valid_to > received_at"
    )
    return effective_updates.withColumnRenamed("received_at", "valid_from")


def transaction_versions(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write every transaction version with its validity interval, so that historical figures can be audited.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded. An original
    row has no ``update_id`` and is valid until the first update for its key is received. An update is valid until
    one with a higher id is received, so a late update that is already superseded is dropped. Deletes close a version
    without creating one. Overwrites the ``transaction_versions`` table, which :func:`transactions_as_of` reads.
    """
    warehouse = Warehouse(spark, source)
    folder = warehouse.output_folder(output)
    updates = warehouse.updates.filter(all_not_null("transaction_key"))
    with Workspace(spark):
        versions = union_by_name(
            [
                _build_original_versions(warehouse.transactions, updates),
                _build_corrected_versions(updates),
            ]
        )
        history = versions.select(
            *TRANSACTION_COLUMNS, "update_id", "valid_from", "valid_to"
        )
        return replace_table(history, folder, VERSION_TABLE)


def transactions_as_of(
    spark: SparkSession, folder: Location, instant: datetime
) -> DataFrame:
    """Read the fact table from the versions in ``folder``, with corrections received up to wall-clock ``instant``."""
    as_of = lit(instant.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return (
        spark.read.parquet(table_path(folder, VERSION_TABLE))
        .filter(has_started & not_expired)
        .select(TRANSACTION_COLUMNS)
    )
