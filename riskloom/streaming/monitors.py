"""Streaming aggregations that upsert changed rows into a table after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, window

from riskloom import policy
from riskloom.analyses.accounts import (
    aggregate_exposure_by_account,
    add_recommended_action,
)
from riskloom.functions.exact import zero_if_null, percent
from riskloom.functions.measures import (
    flagged_volume,
    is_flagged,
    all_not_null,
    row_count,
    total_cents,
    volume,
)
from riskloom.operators.joins import filter_by_keys
from riskloom.operators.rows import literal_rows
from riskloom.operators.series import with_spike_flag, with_trailing_volume
from riskloom.scoring.signals import (
    COUNTERS,
    SCORED_COLUMNS,
    SIGNALS,
    sum_counters,
    aggregate_activity,
    with_highest_score,
    worst_kyc_points,
)
from riskloom.sources.batch_tables import UpsertTable
from riskloom.sources.storage import Location, Workspace, materialize_temp
from riskloom.sources.warehouse import Source
from riskloom.streaming.runner import CATCH_UP_TRIGGER, Pace, StreamJob


def stream_daily_spikes(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
    window_days: int = policy.SPIKE_WINDOW_DAYS,
) -> DataFrame:
    """Maintain daily volumes and spike flags. Late data updates the affected day and the days after it."""
    job = StreamJob(spark, source, output, "daily_spikes", pace)
    daily_totals = (
        job.read("fact_transactions", ["transaction_date", "amount_usd"])
        .filter(all_not_null("transaction_date"))
        .groupBy("transaction_date")
        .agg(
            row_count().alias("total_transactions"), total_cents().alias("daily_cents")
        )
    )

    def flag_spikes(daily_df: DataFrame) -> DataFrame:
        return with_spike_flag(
            with_trailing_volume(
                daily_df, Window.orderBy("transaction_date"), window_days
            )
        )

    table = UpsertTable(
        spark,
        f"{job.folder}/days",
        flag_spikes(daily_totals).schema,
        ["transaction_date"],
    )

    def upsert_changed_days(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(flag_spikes(batch_df).subtract(table.read()), batch_id)

    # Rows are pre-aggregated by day before reaching the state store, so one partition is enough at any volume.
    job.run(daily_totals, upsert_changed_days, "complete", state_partitions=1)
    return table.read()


def stream_channel_windows(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> DataFrame:
    """Track each channel's flagged rate and volume over a sliding window (one hour by default).

    This surfaces an attack on a single channel within minutes. Windows are aligned to wall-clock time and have no
    watermark, so a late row updates every window it falls in.
    """
    job = StreamJob(spark, source, output, "channel_windows", pace)
    window_metrics = (
        job.read(
            "fact_transactions",
            ["transaction_datetime", "channel", "amount_usd", "is_flagged"],
        )
        .select(
            window("transaction_datetime", length, slide)["start"].alias(
                "window_start"
            ),
            "*",
        )
        .groupBy("window_start", "channel")
        .agg(
            row_count().alias("total_transactions"),
            count_if(is_flagged()).alias("flagged_transactions"),
            percent(count_if(is_flagged()), row_count()).alias("flagged_pct"),
            zero_if_null(volume()).alias("total_volume"),
            zero_if_null(flagged_volume()).alias("flagged_volume"),
        )
    )
    table = UpsertTable(
        spark,
        f"{job.folder}/windows",
        window_metrics.schema,
        ["window_start", "channel"],
    )
    job.run(window_metrics, table.upsert, "update")
    return table.read()


def stream_account_actions(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
    min_flagged: int = policy.ACTION_MIN_FLAGGED,
) -> DataFrame:
    """Maintain the list of accounts to freeze, escalate, monitor or review. Actions can later be downgraded."""
    job = StreamJob(spark, source, output, "account_actions", pace)
    key_columns = ["customer_key", "account_key"]
    transactions = job.read(
        "fact_transactions",
        [*key_columns, "is_flagged", "amount_usd", "transaction_date"],
    )
    # Flags are summed without validation, so a negative value can remove an account from the list.
    exposure = aggregate_exposure_by_account(
        transactions, expr("sum(greatest(is_flagged, 0)) AS positive_flags")
    )
    actions = add_recommended_action(
        exposure.filter(col("positive_flags") >= min_flagged).select(
            *key_columns,
            "total_transactions",
            "flagged_transactions",
            "flagged_rate_pct",
            zero_if_null("flagged_amount").alias("flagged_amount"),
        )
    )
    live_predicate = f"flagged_transactions >= {min_flagged}"
    table = UpsertTable(
        spark, f"{job.folder}/actions", actions.schema, key_columns, live=live_predicate
    )
    job.run(actions, table.upsert, "update")
    return table.read()


def stream_watchlist(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
    scorecard: policy.Scorecard = policy.SCORECARD,
) -> DataFrame:
    """Maintain each customer's 100-point risk score, rescoring only the customers in each micro-batch.

    Each batch is aggregated independently, splitting its hot keys, and added to the counters stored with the scores.
    Points and flags from the dimension tables are precomputed once, when the stream starts.
    """
    job = StreamJob(spark, source, output, "watchlist", pace)
    warehouse = job.warehouse
    output_columns = ["customer_key", *SIGNALS, "total_risk_score", "risk_tier"]

    def score(counters: DataFrame, kyc: DataFrame | None = None) -> DataFrame:
        return with_highest_score(warehouse, counters, scorecard, kyc).select(
            *output_columns, *COUNTERS
        )

    empty_counters = literal_rows(
        spark, [], ", ".join(f"{name} bigint" for name in ("customer_key", *COUNTERS))
    )
    table = UpsertTable(
        spark, f"{job.folder}/scores", score(empty_counters).schema, ["customer_key"]
    )

    with Workspace(spark) as workspace:
        warehouse.store(workspace, "merchant_flags", "location_flags")
        unverified = worst_kyc_points(warehouse, scorecard).filter(
            "kyc_status_score != 0"
        )
        kyc = workspace.keep(unverified.sortWithinPartitions("customer_key"))

        def rescore_batch(transactions: DataFrame, batch_id: int) -> None:
            batch_counters = materialize_temp(
                aggregate_activity(warehouse, transactions, scorecard)
            )
            customers = batch_counters.select("customer_key")
            counters = sum_counters(
                table.read(only=customers, before=batch_id), batch_counters
            )
            table.upsert(
                score(counters, filter_by_keys(kyc, customers)).sortWithinPartitions(
                    "customer_key"
                ),
                batch_id,
            )

        job.run(
            job.read("fact_transactions", SCORED_COLUMNS).filter(
                all_not_null("customer_key")
            ),
            rescore_batch,
        )
    return table.read().select(output_columns)
