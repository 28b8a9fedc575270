"""Access to the input tables and to the deduplicated (one row per key) dimension views shared across jobs."""

import os
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, when, xxhash64

from riskloom.functions.measures import row_count, total_cents
from riskloom.functions.text import normalize_text
from riskloom.operators.joins import fits_broadcast
from riskloom.sources.schemas import WAREHOUSE_TABLES, stored_schema
from riskloom.sources.storage import (
    Location,
    Workspace,
    exists,
    new_folder,
    qualify_path,
    table_path,
)

Source = Union[Location, Sequence[Location], Mapping[str, DataFrame], "Warehouse"]

# Incrementally updated tables are partitioned by key range. The partition column is dropped on read.
KEY_RANGE = "key_range"


class Warehouse:
    """Reads tables from a directory of ``<table>.parquet``, a list of such directories, or DataFrames by table name.

    With several directories, the first that contains a table takes precedence, so a corrected fact table can overlay
    the original warehouse. Tables are loaded lazily, so a source needs only the tables that a job reads.
    The source can also be another warehouse, in which case its cached and materialized views are reused.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
        self.segment_totals: DataFrame | None = None
        if isinstance(source, Warehouse):
            vars(self).update(vars(source))

    @property
    def folders(self) -> list[Location]:
        """The source directories, or an empty list for a DataFrame-backed source."""
        if isinstance(self.source, Location):
            return [self.source]
        return [] if isinstance(self.source, Mapping) else list(self.source)

    def path_of(self, name: str) -> str | None:
        """Return a table's path, or ``None`` for a DataFrame-backed source."""
        *overlay_paths, base_path = [
            table_path(folder, name) for folder in self.folders
        ] or [None]
        return next(
            (path for path in overlay_paths if exists(self.spark, path)), base_path
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = stored_schema(name)
        if isinstance(self.source, Mapping):
            return self.source[name].to(schema)
        return (
            self.spark.read.schema(schema).parquet(self.path_of(name)).drop(KEY_RANGE)
        )

    def fingerprint(self, *names: str) -> int | None:
        """Hash the tables' file paths, sizes and modification times. Return ``None`` for a DataFrame-backed source."""
        if not self.folders:
            return None
        files = self.spark.read.load(
            [self.path_of(name) for name in names],
            "binaryFile",
            recursiveFileLookup=True,
        )
        return files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def store(self, workspace: Workspace, *view_names: str) -> None:
        """Materialize the named views so that a job can reuse them while ``workspace`` is open."""
        for name in view_names:
            setattr(self, name, workspace.keep(getattr(self, name)))

    def create_views(self) -> None:
        """Register each warehouse table as a temp view of the same name, for ad hoc ``spark.sql`` queries."""
        for name in WAREHOUSE_TABLES:
            self.table(name).createOrReplaceTempView(name)

    def output_folder(self, output: Location | None) -> str:
        """Resolve a job's output directory, which must differ from the source. Defaults to a new shared directory."""
        if output is None:
            return new_folder(self.spark, "output")
        if any(
            qualify_path(self.spark, output) == qualify_path(self.spark, folder)
            for folder in self.folders
        ):
            raise ValueError(
                f"The output folder must differ from the source folder: {output}"
            )
        return os.fspath(output).rstrip("/")

    def _dimension(self, name: str) -> DataFrame:
        """Read a dimension. If it is broadcastable, coalesce it to one partition so that grouping needs no shuffle."""
        df = self.table(name)
        return df.coalesce(1) if fits_broadcast(df) else df

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("fact_transactions")

    @cached_property
    def customers(self) -> DataFrame:
        return self._dimension("dim_customer")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._dimension("dim_account")

    @cached_property
    def merchants(self) -> DataFrame:
        return self._dimension("dim_merchant")

    @cached_property
    def locations(self) -> DataFrame:
        return self._dimension("dim_location")

    @cached_property
    def dates(self) -> DataFrame:
        return self._dimension("dim_date")

    @cached_property
    def updates(self) -> DataFrame:
        return self.table("transaction_updates")

    @cached_property
    def flagged(self) -> DataFrame:
        """Flagged transactions, with the columns used by the exposure reports."""
        flagged = self.transactions.filter("is_flagged = 1")
        return flagged.selectExpr(
            "customer_key", "date_key", "channel", "fraud_type", "amount_usd"
        )

    @cached_property
    def daily_totals(self) -> DataFrame:
        """Counts of ``transactions`` and non-null ``amounts``, and total ``cents``, per day and location."""
        return self.transactions.groupBy(
            "date_key", "transaction_date", "location_key"
        ).agg(
            row_count().alias("transactions"),
            count("amount_usd").alias("amounts"),
            total_cents().alias("cents"),
        )

    @cached_property
    def merchant_flags(self) -> DataFrame:
        """``merchant_key, merchant_rows, is_shell_merchant``: the row count and flag sum per key."""
        return _flag_per_key(
            self.merchants, "merchant_key", "is_shell_merchant", "merchant_rows"
        )

    @cached_property
    def location_flags(self) -> DataFrame:
        """``location_key, location_rows, is_high_risk_country``, like ``merchant_flags``."""
        return _flag_per_key(
            self.locations, "location_key", "is_high_risk_country", "location_rows"
        )

    @cached_property
    def shell_merchants(self) -> DataFrame:
        """``merchant_key, is_shell`` for each key with at least one row flagged as a shell merchant."""
        return _distinct_keys_with_flag(
            self.merchants.filter("is_shell_merchant = 1"), "merchant_key", "is_shell"
        )

    @cached_property
    def high_risk_locations(self) -> DataFrame:
        """``location_key, is_high_risk`` for each key with at least one row flagged as high-risk."""
        return _distinct_keys_with_flag(
            self.locations.filter("is_high_risk_country = 1"),
            "location_key",
            "is_high_risk",
        )

    @cached_property
    def closed_accounts(self) -> DataFrame:
        """``account_key, is_closed`` for each key with at least one row whose normalized status is closed."""
        closed = self.accounts.filter(normalize_text("account_status") == "closed")
        return _distinct_keys_with_flag(closed, "account_key", "is_closed")

    @cached_property
    def location_countries(self) -> DataFrame:
        """``location_key, country``, resolving conflicting rows to the first country in code point order."""
        return self.locations.groupBy("location_key").agg(
            F.min("country").alias("country")
        )

    @cached_property
    def fraud_targets(self) -> DataFrame:
        """``customer_key, is_fraud_target``: the maximum valid label (0 or 1) per non-null key, or null if none."""
        return _max_flag_per_key(self.customers, "customer_key", "is_fraud_target")

    @cached_property
    def shell_marks(self) -> DataFrame:
        """``merchant_key, is_shell_merchant``: the maximum valid flag (0 or 1) per non-null key, or null if none."""
        return _max_flag_per_key(self.merchants, "merchant_key", "is_shell_merchant")


def _flag_per_key(
    dimension: DataFrame, key: str, flag_col: str, count_col: str
) -> DataFrame:
    """Count rows and sum the flag per key, so duplicate keys keep their weight without fanning out other signals."""
    return dimension.groupBy(key).agg(
        row_count().alias(count_col), F.sum(flag_col).alias(flag_col)
    )


def _max_flag_per_key(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    valid_flag = when(col(flag_col).isin(0, 1), col(flag_col))
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.max(valid_flag).alias(flag_col))
    )


def _distinct_keys_with_flag(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    return (
        df.filter(f"{key} IS NOT NULL")
        .select(key)
        .distinct()
        .withColumn(flag_col, lit(True))
    )
