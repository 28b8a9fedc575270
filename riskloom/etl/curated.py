"""Deduplicated, enriched and clustered copies of the fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.clock import month_label
from riskloom.functions.measures import all_not_null, row_count
from riskloom.functions.ordering import ascending
from riskloom.operators.joins import fits_broadcast, look_up, split_by_bloom_filter
from riskloom.operators.rows import first_per_key
from riskloom.operators.skew import HotKeys
from riskloom.session import run_concurrently
from riskloom.sources.schemas import TRANSACTION_COLUMNS, WAREHOUSE_TABLES
from riskloom.sources.storage import Location, Workspace, replace_table
from riskloom.sources.warehouse import Source, Warehouse

FACT_COLUMNS = (
    "transaction_key",
    "transaction_id",
    "customer_key",
    "account_key",
    "merchant_key",
    "transaction_datetime",
    "channel",
    "amount_usd",
    "is_flagged",
    "fraud_type",
)

# Each dimension's join key, followed by the attributes it adds to a transaction.
ENRICHMENTS = {
    "dim_customer": (
        "customer_key",
        "customer_segment",
        "kyc_status",
        "country AS home_country",
    ),
    "dim_account": ("account_key", "account_type", "account_status"),
    "dim_merchant": (
        "merchant_key",
        "merchant_category",
        "is_shell_merchant",
        "risk_rating",
    ),
    "dim_location": (
        "location_key",
        "country AS transaction_country",
        "is_high_risk_country",
    ),
    "dim_date": ("date_key", "day_of_week", "is_weekend"),
}


def _keep_first_per_id(transactions: DataFrame) -> DataFrame:
    """Deduplicate like ``first_per_key``, with one sort instead of two.

    Rows with a null id are all kept, and are salted with a hash to avoid skew.
    """
    is_null_id = isnull("transaction_id")
    salt = when(is_null_id, xxhash64(spark_partition_id(), *TRANSACTION_COLUMNS))
    sort_columns = [name for name in TRANSACTION_COLUMNS if name != "transaction_id"]
    id_window = Window.partitionBy("transaction_id", "spread").orderBy(
        ascending(*sort_columns)
    )
    rows_per_id = row_count().over(
        id_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        transactions.withColumn("spread", salt)
        .withColumns(
            {
                "place": row_number().over(id_window),
                "copies": when(is_null_id, 1).otherwise(rows_per_id),
            }
        )
        .filter(is_null_id | (col("place") == 1))
        .select(*TRANSACTION_COLUMNS, "copies")
    )


def deduplicate(transactions: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per transaction id, with the id's row count in ``copies``.

    Rows with a null id are all kept. Nearly every id is unique, so id hashes are counted first and full rows are
    shuffled only for possible duplicates. Partial aggregation before the shuffle is worthwhile only for hot keys.
    """
    id_hash = xxhash64("transaction_id")
    hash_counts = (
        transactions.filter(all_not_null("transaction_id"))
        .groupBy(id_hash.alias("id_hash"))
        .count()
    )
    unique_rows, possible_duplicates = split_by_bloom_filter(
        transactions, id_hash, hash_counts.filter("count > 1").select("id_hash")
    )
    # Bitwise NOT makes the highest key sort first and, unlike negation, cannot overflow.
    inverted_key = {"transaction_key": bitwise_not("transaction_key")}
    hot_keys = HotKeys(
        possible_duplicates.filter(all_not_null("transaction_id")), "transaction_id"
    )
    deduped = hot_keys.route(
        possible_duplicates.withColumns(inverted_key),
        ordinary=_keep_first_per_id,
        hot=partial(first_per_key, key="transaction_id"),
    )
    return deduped.withColumns(inverted_key).unionByName(
        unique_rows.selectExpr(*TRANSACTION_COLUMNS, "1L AS copies")
    )


def transactions_dedup(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write a fact table with one row per transaction id, so duplicates and resent records do not inflate exposure.

    The table is written to ``output`` as ``fact_transactions``, so it can overlay the source of any other job.
    """
    warehouse = Warehouse(spark, source)
    folder = warehouse.output_folder(output)
    with Workspace(spark):
        return replace_table(
            deduplicate(warehouse.transactions), folder, "fact_transactions"
        )


def join_customers_and_accounts(
    transactions: DataFrame, dimensions: dict[str, DataFrame], workspace: Workspace
) -> DataFrame:
    """Join the dimensions that grow with the data: customers, accounts and merchants.

    If neither customers nor accounts can be broadcast, they are pre-joined on the distinct key pairs, which saves
    one shuffle of the transactions.
    """
    holder_dims = {key: dimensions[key] for key in ("customer_key", "account_key")}
    if any(map(fits_broadcast, holder_dims.values())):
        return look_up(
            transactions, **holder_dims, merchant_key=dimensions["merchant_key"]
        )
    composite_key = struct(*holder_dims).alias("holder")
    customer_accounts = look_up(
        workspace.keep(transactions.select(*holder_dims).distinct()), **holder_dims
    )
    holder_lookup = workspace.keep(
        customer_accounts.withColumn("holder", composite_key).drop(*holder_dims)
    )
    return look_up(
        transactions.select("*", composite_key),
        merchant_key=dimensions["merchant_key"],
        holder=holder_lookup,
    )


def enriched_transactions(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write all transactions with customer, account, merchant, location and date attributes, partitioned by month.

    Each dimension is first deduplicated on its join key, so counts and sums match those of the fact table.
    """
    warehouse = Warehouse(spark, source)
    folder = warehouse.output_folder(output)
    month = month_label("transaction_date").alias("transaction_month")
    transactions = warehouse.transactions.select(
        *FACT_COLUMNS, month, "location_key", "date_key"
    )
    with Workspace(spark) as workspace:

        def deduplicate_dimension(table: str) -> tuple[str, DataFrame]:
            key, *attributes = ENRICHMENTS[table]
            deduped = first_per_key(
                warehouse.table(table).selectExpr(key, *attributes), key
            )
            return key, workspace.keep(deduped.drop("copies"))

        dimensions = dict(run_concurrently(spark, deduplicate_dimension, ENRICHMENTS))
        attribute_columns = [
            name for dimension in dimensions.values() for name in dimension.columns[1:]
        ]
        # Rebalance so each task writes to one month. The location and date dimensions stay small, so they are joined
        # after that shuffle.
        by_month = join_customers_and_accounts(
            transactions, dimensions, workspace
        ).hint("rebalance", "transaction_month")
        enriched = look_up(
            by_month,
            like=transactions,
            **{key: dimensions[key] for key in ("location_key", "date_key")}
        )
        result = enriched.selectExpr(
            *FACT_COLUMNS, "transaction_month", *attribute_columns
        )
        return replace_table(
            result, folder, "enriched_transactions", partition_by=["transaction_month"]
        )


def warehouse_by_customer(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Copy the warehouse with transactions clustered by customer and time, as a faster source for other jobs.

    In load order most customers appear only once per task, so aggregating by customer or account shuffles nearly
    every row. After clustering it shuffles about one row per key. Files are split by size, so a high-volume customer
    spans many files.
    """
    warehouse = Warehouse(spark, source)
    folder = warehouse.output_folder(output)
    # The input partition id is a tiebreaker, so even exact duplicates can be split across files.
    sort_columns = ["customer_key", "transaction_datetime", "origin"]
    with_partition_id = warehouse.transactions.withColumn(
        "origin", spark_partition_id()
    )
    tables = {name: warehouse.table(name) for name in WAREHOUSE_TABLES}
    tables["fact_transactions"] = (
        with_partition_id.repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .drop("origin")
    )
    run_concurrently(
        spark, lambda name: replace_table(tables[name], folder, name), tables
    )
    return Warehouse(spark, folder).transactions
