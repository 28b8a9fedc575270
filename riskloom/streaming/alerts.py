"""Streaming alerts on transactions and transaction updates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, row_number, when
from pyspark.sql.types import StructType

from riskloom import policy
from riskloom.analyses.velocity import get_customer_events
from riskloom.functions.clock import (
    DAY,
    HOUR,
    from_micros,
    max_duration_rounding_to,
    to_micros,
)
from riskloom.functions.exact import ratio
from riskloom.functions.measures import false_if_null, is_flagged, all_not_null
from riskloom.operators.joins import look_up, filter_by_keys
from riskloom.operators.rows import literal_rows, union_by_name
from riskloom.operators.runs import count_by_time_bucket, with_run_start
from riskloom.session import partitions_for
from riskloom.sources.batch_tables import UpsertTable
from riskloom.sources.storage import Location, Workspace, materialize_temp
from riskloom.sources.warehouse import Source
from riskloom.streaming.history import AlertLog, HistoryTable, days_between
from riskloom.streaming.runner import CATCH_UP_TRIGGER, Pace, StreamJob

# Maps each alert rule to the flag column that indicates a violation.
ALERT_RULES = {
    "shell_merchant": "is_shell",
    "high_risk_country": "is_high_risk",
    "closed_account": "is_closed",
}

RULE_ALERT_COLUMNS = """
    rule string, transaction_id string, account_key bigint, transaction_datetime timestamp_ntz, amount_usd decimal(12,2)
"""
LATE_FLAG_COLUMNS = """
    update_id bigint, transaction_datetime timestamp_ntz, transaction_key bigint,
    fraud_type string, amount_usd decimal(12,2), delay_hours decimal(22,2)
"""
RUN_COLUMNS = "customer_key bigint, first_micros bigint, last_micros bigint, events bigint, sign int"

# AQE sizes tasks by shuffle bytes, but spans need many times that much memory during a sort.
SPANS_PER_TASK = 500_000


def stream_rule_alerts(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Alert on transactions with shell merchants, in high-risk countries or on closed accounts.

    Emits one alert per violated rule. Duplicate and resent transactions alert only once, however far apart they arrive.
    Skew is detected per micro-batch, so a merchant or account is split across tasks as soon as it becomes a hot key.
    """
    job = StreamJob(spark, source, output, "rule_alerts", pace)
    warehouse = job.warehouse
    schema = StructType.fromDDL(RULE_ALERT_COLUMNS)
    alerts = AlertLog(spark, f"{job.folder}/alerts", schema)
    columns = schema.names[1:]
    violations = array(
        [when(col(flag_col), rule) for rule, flag_col in ALERT_RULES.items()]
    )

    def process_batch(transactions: DataFrame, batch_id: int) -> None:
        joined = look_up(
            transactions,
            merchant_key=warehouse.shell_merchants,
            location_key=warehouse.high_risk_locations,
            account_key=warehouse.closed_accounts,
        )
        alerts.append(
            joined.select(explode(violations).alias("rule"), *columns).filter(
                all_not_null("rule")
            ),
            batch_id,
        )

    with Workspace(spark) as workspace:
        warehouse.store(
            workspace, "shell_merchants", "high_risk_locations", "closed_accounts"
        )
        job.run(
            job.read("fact_transactions", [*columns, "merchant_key", "location_key"]),
            process_batch,
        )
    return alerts.read()


class CustomerRuns:
    """Changelog of each customer's transaction runs (sessions), stored as start time, end time and event count.

    A run is inserted with ``sign`` 1 and retracted with -1 when a later row merges it into a longer run.
    Runs of up to a day are stored by start day. The few longer runs are kept in a separate table.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap: int):
        schema = StructType.fromDDL(RUN_COLUMNS)
        self._max_gap = max_gap
        self._run = schema.names[:-1]
        self._short = HistoryTable(
            spark, f"{path}/short", schema, col("first_micros"), "customer_key"
        )
        self._long = UpsertTable(
            spark, f"{path}/long", schema, self._run, live="sign > 0"
        )

    def extend(self, events: DataFrame, batch: int) -> DataFrame:
        """Merge a batch of events into the runs and return the changelog rows. A late event can merge two runs."""
        buckets = materialize_temp(
            count_by_time_bucket(events, "customer_key", self._max_gap)
        )
        spans = union_by_name(
            [
                buckets.withColumn("new", lit(True)),
                materialize_temp(self._next_to(buckets, batch)),
            ]
        )
        num_partitions = partitions_for(
            events.sparkSession, spans.count(), SPANS_PER_TASK
        )
        changes = materialize_temp(
            self._entries(spans.repartition(num_partitions, "customer_key"))
        )
        is_long = col("last_micros") - col("first_micros") > DAY
        self._short.record(changes.filter(~is_long), batch)
        self._long.upsert(changes.filter(is_long), batch)
        return changes

    def _entries(self, spans: DataFrame) -> DataFrame:
        """In one pass, emit an insert for each run with a ``new`` span and retractions for the runs it replaces."""
        ordered_window = Window.partitionBy("customer_key", "run_start").orderBy(
            "first_micros"
        )
        run_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sessionized = with_run_start(spans, "customer_key", self._max_gap).withColumns(
            {
                "place": row_number().over(ordered_window),
                "grown": F.max("new").over(run_window),
                "run_end": F.max("last_micros").over(run_window),
                "run_events": F.sum("events").over(run_window),
            }
        )
        signs = expr("array(if(place = 1, 1, NULL), if(new IS NULL, -1, NULL))")
        changes = (
            sessionized.filter("grown")
            .withColumn("sign", explode(signs))
            .filter(all_not_null("sign"))
        )
        return changes.selectExpr(
            "customer_key",
            "first_micros",
            "if(sign > 0, run_end, last_micros) AS last_micros",
            "if(sign > 0, run_events, events) AS events",
            "sign",
        )

    def _next_to(self, buckets: DataFrame, batch: int) -> DataFrame:
        days = days_between(
            buckets,
            col("first_micros") - self._max_gap - DAY,
            col("last_micros") + self._max_gap,
        )
        changes = self._short.recall(days, before=batch).unionByName(
            self._long.read(before=batch)
        )
        num_partitions = partitions_for(
            buckets.sparkSession, changes.count(), SPANS_PER_TASK
        )
        candidates = filter_by_keys(
            changes, buckets.select("customer_key")
        ).repartition(num_partitions, *self._run)
        return (
            candidates.groupBy(self._run)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign > 0")
            .drop("sign")
        )


class RapidTotals(UpsertTable):
    """Per-customer totals over runs of two or more events. Each batch writes deltas, which are aggregated on read."""

    def __init__(self, spark: SparkSession, path: str):
        empty_changes = literal_rows(spark, [], RUN_COLUMNS)
        super().__init__(
            spark, path, self._added_by(empty_changes).schema, ["customer_key"]
        )

    def add(self, changes: DataFrame, batch: int) -> None:
        """Apply a batch of :class:`CustomerRuns` changelog rows to the totals."""
        self.upsert(self._added_by(changes), batch)

    def _added_by(self, changes: DataFrame) -> DataFrame:
        deltas = changes.filter("events >= 2").select(
            "customer_key",
            expr("sign * (events - 1) AS rapid_pairs"),
            col("sign").alias("rapid_runs"),
            col("events").alias("longest_run"),
            from_micros("first_micros").alias("first_rapid_at"),
            from_micros("last_micros").alias("last_rapid_at"),
        )
        return self._summed(deltas)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self._summed(snapshot.unionByName(changes))

    def _summed(self, partial_totals: DataFrame) -> DataFrame:
        aggregations = zip(
            partial_totals.columns[1:6],
            (F.sum, F.sum, F.max, F.min, F.max),
            strict=True,
        )
        return partial_totals.groupBy("customer_key").agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations]
        )


def stream_rapid_alerts(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
    max_gap_minutes: int = policy.RAPID_GAP_MINUTES,
    min_pairs: int = policy.RAPID_MINIMUM,
) -> DataFrame:
    """Monitor rapid repeat transactions per customer, merging late-arriving rows by event time.

    Runs are stored in tables rather than keyed state, so each batch can be pre-aggregated into hourly buckets before
    it is merged with a customer's history. A batch reads only the runs from the days adjacent to those buckets.
    """
    job = StreamJob(spark, source, output, "rapid_alerts", pace)
    runs = CustomerRuns(
        spark, f"{job.folder}/runs", max_duration_rounding_to(max_gap_minutes)
    )
    totals = RapidTotals(spark, f"{job.folder}/alerts")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        totals.add(runs.extend(events, batch_id), batch_id)

    job.run(
        get_customer_events(
            job.read("fact_transactions", ["customer_key", "transaction_datetime"])
        ),
        process_batch,
    )
    return totals.read().filter(col("rapid_pairs") >= min_pairs)


def _read_unflagged_and_flag_updates(job: StreamJob) -> DataFrame:
    """Union unflagged transactions and updates that set a flag into one stream. Only updates have an ``update_id``."""
    transactions = job.read(
        "fact_transactions", ["transaction_key", "transaction_datetime", "is_flagged"]
    )
    unflagged = transactions.filter(~false_if_null(is_flagged())).withColumn(
        "micros", to_micros("transaction_datetime")
    )

    output_cols = ["transaction_key", "update_id", "fraud_type", "amount_usd"]
    updates = job.read(
        "transaction_updates", [*output_cols, "received_at", "is_flagged", "is_deleted"]
    )
    flags = updates.filter("is_flagged = 1 AND is_deleted IS DISTINCT FROM 1")
    events = union_by_name(
        [unflagged, flags.withColumn("micros", to_micros("received_at"))]
    )
    return events.select(*output_cols, "micros").filter(
        all_not_null("transaction_key", "micros")
    )


def _join_late_flags(
    unflagged: DataFrame, flags: DataFrame, max_delay: int
) -> DataFrame:
    """Join unflagged transactions to flag updates that follow within ``max_delay``, deduplicating both sides first."""
    delay = expr("micros - passed")
    return (
        look_up(
            unflagged.toDF("transaction_key", "passed").distinct(),
            how="inner",
            transaction_key=flags.distinct(),
        )
        .filter(delay.between(0, max_delay))
        .select(
            "update_id",
            from_micros("passed").alias("transaction_datetime"),
            "transaction_key",
            "fraud_type",
            "amount_usd",
            ratio(delay, lit(HOUR)).alias("delay_hours"),
        )
    )


def _split_arrivals(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    unflagged = events.filter("update_id IS NULL").select("transaction_key", "micros")
    return unflagged, events.filter(all_not_null("update_id"))


def stream_late_flags(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
    max_delay_days: int = 30,
) -> DataFrame:
    """Join updates to transactions, in either arrival order, to report fraud that was not flagged initially.

    A stream-stream join would keep every transaction in keyed state indefinitely, and join all duplicates of a
    transaction to all duplicates of its update in a single task. Instead, unflagged transactions and flag updates are
    stored separately by day. New flags are joined to transactions from the preceding days, and new transactions to
    previously stored flags from the following days, so no pair is produced twice.
    """
    job = StreamJob(spark, source, output, "late_flags", pace)
    events = _read_unflagged_and_flag_updates(job)
    max_delay = max_delay_days * DAY
    event_time = col("micros")
    empty_txns, empty_flags = _split_arrivals(
        literal_rows(spark, [], events.schema.toDDL())
    )
    txn_history = HistoryTable(
        spark, f"{job.folder}/passes", empty_txns.schema, event_time, "transaction_key"
    )
    flag_history = HistoryTable(
        spark, f"{job.folder}/flags", empty_flags.schema, event_time, "transaction_key"
    )
    alerts = AlertLog(
        spark, f"{job.folder}/matches", StructType.fromDDL(LATE_FLAG_COLUMNS)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_txns, new_flags = _split_arrivals(materialize_temp(batch.distinct()))
        old_txns = txn_history.recall(
            days_between(new_flags, event_time - max_delay, event_time), before=batch_id
        )
        old_flags = flag_history.recall(
            days_between(new_txns, event_time, event_time + max_delay), before=batch_id
        )
        candidates = filter_by_keys(
            old_txns.unionByName(new_txns), new_flags.select("transaction_key")
        )
        matches = [
            _join_late_flags(candidates, new_flags, max_delay),
            _join_late_flags(new_txns, old_flags, max_delay),
        ]
        alerts.append(union_by_name(matches), batch_id)
        txn_history.record(new_txns, batch_id)
        flag_history.record(new_flags, batch_id)

    job.run(events, process_batch)
    return alerts.read()
