"""Apply the corrections feed and report its impact.

For each transaction key, the update with the highest ``update_id`` takes precedence: it either deletes all rows with
that key or replaces them with the updated row. Updates with a null key are ignored.
"""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskloom.functions.clock import month_label
from riskloom.functions.exact import to_report_decimal, integer_divide
from riskloom.functions.measures import is_flagged, all_not_null, volume_where
from riskloom.operators.joins import (
    fits_broadcast,
    look_up,
    filter_by_keys,
    split_by_bloom_filter,
)
from riskloom.operators.rows import literal_rows, union_by_name
from riskloom.policy import SCORECARD, Scorecard
from riskloom.scoring.signals import (
    COUNTERS,
    SCORED_COLUMNS,
    sum_counters,
    aggregate_activity,
    customer_scores,
    negate_counters,
    with_highest_score,
    worst_kyc_points,
)
from riskloom.session import session_settings
from riskloom.sources.batch_tables import AppendTable, UpsertTable
from riskloom.sources.schemas import TRANSACTION_COLUMNS
from riskloom.sources.storage import (
    Location,
    Workspace,
    is_complete,
    replace_table,
    materialize_temp,
    table_path,
    write_complete,
)
from riskloom.sources.warehouse import KEY_RANGE, Source, Warehouse

NOT_DELETED = "is_deleted IS DISTINCT FROM 1"

FACT_TABLE = "fact_transactions"
# Target rows per key-range partition, and so roughly how many rows a single correction rewrites.
ROWS_PER_RANGE = 8_000_000
# Shuffle the table by key range only if its existing partitioning would average fewer rows per file than this.
MIN_ROWS_PER_FILE = 50_000
# A task that writes to at most this many partitions uses concurrent writers instead of sorting its rows.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

SCORING_INPUT_TABLES = (FACT_TABLE, "dim_customer", "dim_merchant", "dim_location")
SCORE_COLUMNS = ", ".join(
    [
        *(f"{name} bigint" for name in ("customer_key", *COUNTERS)),
        "total_risk_score int",
        "risk_tier string",
    ]
)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each transaction key, including deletes."""
    valid_updates = updates.filter(all_not_null("transaction_key"))
    return (
        valid_updates.groupBy("transaction_key")
        .agg(max_by(struct("*"), "update_id").alias("newest"))
        .select("newest.*")
    )


def _get_corrected_keys(updates: DataFrame) -> DataFrame:
    return updates.select("transaction_key").distinct()


def _filter_newer_updates(applied: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each key's latest update if newer than those in ``applied``, with the ``applied_id`` it supersedes."""
    applied_versions = applied.groupBy("transaction_key").agg(
        F.max("update_id").alias("applied_id")
    )
    joined = get_latest_updates(updates).join(
        applied_versions, "transaction_key", "left"
    )
    return joined.filter("applied_id IS NULL OR update_id > applied_id")


def _get_unchanged_transactions(
    transactions: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Anti-join transactions against ``updates``, returning the unshuffled rows and the few that needed a shuffle."""
    updated_keys = updates.select("transaction_key")
    if fits_broadcast(updated_keys):
        return look_up(
            transactions, how="left_anti", transaction_key=updated_keys
        ), transactions.limit(0)
    unshuffled, possible_matches = split_by_bloom_filter(
        transactions, col("transaction_key"), updated_keys
    )
    return unshuffled, look_up(
        possible_matches, how="left_anti", transaction_key=updated_keys
    )


class TransactionStore:
    """A copy of the fact table that merges correction batches idempotently and in any order.

    The table is plain Parquet partitioned by key range, so ``folder`` can be the source of any job. A merge rewrites
    only the affected partitions. It stages them all before overwriting any, so the next merge can complete an
    interrupted one. A log of applied versions prevents an older update from overwriting a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._layout = f"{folder}/corrections/layout"
        self._staged = f"{folder}/corrections/staged"
        versions_schema = StructType.fromDDL("transaction_key bigint, update_id bigint")
        self._versions = AppendTable(
            spark, f"{folder}/corrections/versions", versions_schema
        )

    def exists(self) -> bool:
        """Return whether :meth:`create` has completed."""
        return is_complete(self._spark, self._layout)

    def create(self, transactions: DataFrame, updates: DataFrame) -> None:
        """Write the initial table with ``updates`` applied. The key-range width scales with key sparsity."""
        key = col("transaction_key")
        quartiles, key_count = transactions.agg(
            percentile_approx(key, [0.25, 0.75], 100), count(key)
        ).first()
        key_spacing = (
            max(2 * (quartiles[1] - quartiles[0]) // key_count, 1) if key_count else 1
        )
        range_width = min(key_spacing * ROWS_PER_RANGE, 2**62)
        key_range = integer_divide(key, range_width).alias(KEY_RANGE)
        file_count = (
            transactions.select(spark_partition_id().alias("task"), key_range)
            .dropna()
            .distinct()
            .count()
        )
        with Workspace(self._spark) as workspace:
            latest_updates = workspace.keep(get_latest_updates(updates))
            dfs = [
                *_get_unchanged_transactions(transactions, latest_updates),
                latest_updates.filter(NOT_DELETED),
            ]
            unshuffled, *shuffled_dfs = [
                df.select(*TRANSACTION_COLUMNS, key_range) for df in dfs
            ]
            if key_count >= file_count * MIN_ROWS_PER_FILE:
                merged = union_by_name(
                    [
                        unshuffled,
                        union_by_name(shuffled_dfs).hint("rebalance", KEY_RANGE),
                    ]
                )
            else:
                merged = union_by_name([unshuffled, *shuffled_dfs]).hint(
                    "rebalance", KEY_RANGE
                )
            with session_settings(self._spark, UNSORTED_WRITE_CONF):
                replace_table(
                    merged, self._folder, FACT_TABLE, partition_by=[KEY_RANGE]
                )
            write_complete(
                latest_updates.select(self._versions.schema.names),
                self._versions.folder(0),
            )
        write_complete(
            literal_rows(self._spark, [(range_width,)], "range_width bigint"),
            self._layout,
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of corrections, skipping the write if none of them are new."""
        self._publish()
        with Workspace(self._spark) as workspace:
            (range_width,) = self._spark.read.parquet(self._layout).first()
            new_updates = _filter_newer_updates(self._versions.read(), updates).drop(
                "applied_id"
            )
            changes = workspace.keep(
                new_updates.withColumn(
                    KEY_RANGE, integer_divide("transaction_key", range_width)
                )
            )
            if affected_ranges := [
                str(range_id)
                for (range_id,) in changes.select(KEY_RANGE).distinct().collect()
            ]:
                existing_rows = self._read(changes).filter(
                    f"{KEY_RANGE} IN ({', '.join(affected_ranges)})"
                )
                unshuffled, shuffled = _get_unchanged_transactions(
                    existing_rows, changes
                )
                rebalanced = union_by_name([changes, shuffled]).hint(
                    "rebalance", KEY_RANGE
                )
                write_complete(union_by_name([rebalanced, unshuffled]), self._staged)
                self._publish()

    def transactions(self) -> DataFrame:
        """Return the fact table with all corrections merged so far."""
        return Warehouse(self._spark, self._folder).transactions

    def _read(self, like: DataFrame) -> DataFrame:
        schema = like.select(*TRANSACTION_COLUMNS, KEY_RANGE).schema
        return self._spark.read.schema(schema).parquet(
            table_path(self._folder, FACT_TABLE)
        )

    def _publish(self) -> None:
        """Publish any staged partitions to the fact table. This operation is idempotent."""
        if (
            not is_complete(self._spark, self._staged)
            or (staged := self._spark.read.parquet(self._staged)).isEmpty()
        ):
            return
        path = table_path(self._folder, FACT_TABLE)
        active_rows = staged.filter(NOT_DELETED)
        writer = active_rows.select(*TRANSACTION_COLUMNS, KEY_RANGE).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(KEY_RANGE).parquet(path)
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear those explicitly.
        updates = staged.filter(all_not_null("update_id"))
        delete_only_ranges = (
            updates.groupBy(KEY_RANGE)
            .agg(expr(f"any({NOT_DELETED}) AS has_new_row"))
            .filter("NOT has_new_row")
        )
        for (range_id,) in delete_only_ranges.select(KEY_RANGE).collect():
            if (remaining := active_rows.filter(col(KEY_RANGE) == range_id)).isEmpty():
                remaining.select(*TRANSACTION_COLUMNS).write.mode("overwrite").parquet(
                    f"{path}/{KEY_RANGE}={range_id}"
                )
        versions = updates.select(self._versions.schema.names)
        self._versions.append(versions, len(self._versions.batches()))
        write_complete(
            literal_rows(self._spark, [], staged.schema.toDDL()), self._staged
        )


def transactions_upsert(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into a stored copy of the fact table.

    The first run creates the ``fact_transactions`` table in ``output``. Later runs apply only the new corrections
    from their source.
    """
    warehouse = Warehouse(spark, source)
    store = TransactionStore(spark, warehouse.output_folder(output))
    if store.exists():
        store.merge(warehouse.updates)
    else:
        store.create(warehouse.transactions, warehouse.updates)
    return store.transactions()


def exposure_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's reported fraud exposure before and after corrections.

    Shows which published figures need restating. A date correction can move exposure between months.
    """
    warehouse = Warehouse(spark, source)
    columns = ["transaction_key", "transaction_date", "amount_usd"]
    reported = look_up(
        warehouse.transactions.filter(is_flagged()).select(columns),
        transaction_key=_get_corrected_keys(warehouse.updates).withColumn(
            "corrected", lit(True)
        ),
    ).selectExpr(*columns, "true AS before", "corrected IS NULL AS after")
    latest_updates = get_latest_updates(
        warehouse.updates.select("update_id", "is_deleted", "is_flagged", *columns)
    )
    flagged_updates = latest_updates.filter(NOT_DELETED).filter(is_flagged())
    restated = flagged_updates.selectExpr(*columns, "false AS before", "true AS after")

    states = ("before", "after")
    monthly_totals = (
        reported.unionByName(restated)
        .groupBy(month_label("transaction_date").alias("transaction_month"))
        .agg(
            *[count_if(state).alias(f"flagged_{state}") for state in states],
            *[volume_where(col(state)).alias(f"exposure_{state}") for state in states],
        )
    )
    return monthly_totals.withColumn(
        "exposure_change", to_report_decimal(expr("exposure_after - exposure_before"))
    )


class ScoreStore:
    """Storage for customer scores and their counters, the baseline scores, and the corrections applied since.

    Each correction batch goes to a write-ahead log before it is applied to the scores under the same batch id, so
    the next run can recover from a failure between the two steps.
    """

    def __init__(self, warehouse: Warehouse, path: str, scorecard: Scorecard):
        self._warehouse = warehouse
        self._scorecard = scorecard
        spark = warehouse.spark
        self._updates = warehouse.updates.select(
            "update_id", "is_deleted", "transaction_key", *SCORED_COLUMNS
        )
        score_schema = StructType.fromDDL(SCORE_COLUMNS)
        self.scores = UpsertTable(
            spark, path, score_schema, ["customer_key"], live="transactions > 0"
        )
        self._applied = AppendTable(spark, f"{path}/applied", self._updates.schema)
        baseline_schema = StructType.fromDDL(
            "customer_key bigint, total_risk_score int, basis bigint"
        )
        self._starts = AppendTable(spark, f"{path}/starts", baseline_schema)

    def initial_scores(self) -> DataFrame:
        """Return the baseline scores, before any corrections.

        A valid stored baseline is reused unless the input tables or the scorecard have changed.
        """
        input_fingerprint = self._warehouse.fingerprint(*SCORING_INPUT_TABLES)
        fingerprint = (
            None
            if input_fingerprint is None
            else input_fingerprint ^ zlib.crc32(repr(self._scorecard).encode())
        )
        baseline_batches = self._starts.batches()[-1:]
        is_consistent = set(self.scores.snapshots.batches()[-1:]) <= {
            *baseline_batches,
            *self.scores.changes.batches(),
        }
        if (
            not is_consistent
            or self._starts.read_batches(baseline_batches)
            .filter(col("basis") == fingerprint)
            .isEmpty()
        ):
            self.scores.replace(
                self._as_stored(customer_scores(self._warehouse, self._scorecard))
            )
            baseline_batches = self.scores.snapshots.batches()[-1:]
            baseline = self.scores.read().withColumn(
                "basis", lit(fingerprint).cast("bigint")
            )
            self._starts.append(
                baseline.select(self._starts.schema.names), *baseline_batches
            )
        return self._starts.read_batches(baseline_batches)

    def take_corrections(self) -> None:
        """Apply new corrections to the counters and rescore the affected customers."""
        self._catch_up()
        new_updates = materialize_temp(
            _filter_newer_updates(
                self._applied.read_batches(self._logged()), self._updates
            )
        )
        if not new_updates.isEmpty():
            self._applied.append(
                new_updates.select(self._updates.columns), self._next_batch()
            )
            self._catch_up()

    def _next_batch(self) -> int:
        return max([self.scores.next_batch() - 1, *self._applied.batches()]) + 1

    def _logged(self) -> list[int]:
        return [
            batch_id
            for batch_id in self._applied.batches()
            if batch_id > self._starts.batches()[-1]
        ]

    def _as_stored(self, scores: DataFrame) -> DataFrame:
        return scores.select(self.scores.changes.schema.names).sortWithinPartitions(
            "customer_key"
        )

    def _catch_up(self) -> None:
        batch_ids = self._logged()
        if batch_ids and batch_ids[-1] >= self.scores.next_batch():
            deltas = materialize_temp(
                self._counter_changes(
                    *map(self._applied.read_batches, (batch_ids[:-1], batch_ids[-1:]))
                )
            )
            affected_customers = deltas.select("customer_key")
            kyc_points = filter_by_keys(
                worst_kyc_points(self._warehouse, self._scorecard), affected_customers
            )
            updated_counters = sum_counters(
                self.scores.read(only=affected_customers), deltas
            )
            rescored = with_highest_score(
                self._warehouse, updated_counters, self._scorecard, kyc_points
            )
            self.scores.upsert(self._as_stored(rescored), batch_ids[-1])

    def _counter_changes(
        self, previous_updates: DataFrame, new_updates: DataFrame
    ) -> DataFrame:
        """Compute per-customer counter deltas: the rows that ``new_updates`` add minus the rows they remove.

        An update removes its key's latest row in ``previous_updates``, or the original rows if the key has not been
        updated before.
        """
        updated_keys = new_updates.select("transaction_key")
        superseded = materialize_temp(
            get_latest_updates(filter_by_keys(previous_updates, updated_keys))
        )
        originals = filter_by_keys(
            self._warehouse.transactions.select("transaction_key", *SCORED_COLUMNS),
            materialize_temp(
                updated_keys.join(superseded, "transaction_key", "left_anti")
            ),
        )
        removed, added = (
            aggregate_activity(
                self._warehouse,
                df.filter(all_not_null("customer_key")),
                self._scorecard,
            )
            for df in (
                materialize_temp(
                    union_by_name([originals, superseded.filter(NOT_DELETED)])
                ),
                new_updates.filter(NOT_DELETED),
            )
        )
        return sum_counters(added, negate_counters(removed))


def watchlist_refresh(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    scorecard: Scorecard = SCORECARD,
) -> DataFrame:
    """Incrementally refresh the stored customer scores after corrections and report how each score changed.

    The ``customer_scores`` table stores each score with its counters, so a refresh applies only the new corrections.
    The full history is scored on the first run for an ``output``, and again if the warehouse files have changed.
    "Before" always refers to the baseline, with no corrections applied.
    """
    warehouse = Warehouse(spark, source)
    store = ScoreStore(
        warehouse, f"{warehouse.output_folder(output)}/customer_scores", scorecard
    )
    with Workspace(spark):
        baseline = store.initial_scores()
        store.take_corrections()

    combined_scores = union_by_name(
        df.selectExpr("customer_key", f"total_risk_score AS score_{state}")
        for state, df in {"before": baseline, "after": store.scores.read()}.items()
    )
    score_before = F.max("score_before")
    score_after = F.max("score_after")
    movement = (
        when(score_before.isNull(), "new")
        .when(score_after.isNull(), "gone")
        .when(score_after > score_before, "up")
        .when(score_after < score_before, "down")
        .otherwise("same")
    )
    return combined_scores.groupBy("customer_key").agg(
        score_before.alias("score_before"),
        when(score_before.isNotNull(), scorecard.tiers.of(score_before)).alias(
            "tier_before"
        ),
        score_after.alias("score_after"),
        when(score_after.isNotNull(), scorecard.tiers.of(score_after)).alias(
            "tier_after"
        ),
        movement.alias("movement"),
    )
