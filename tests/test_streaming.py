"""Tests that streaming results are independent of arrival order, batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from riskloom.operators.runs import with_run_start
from riskloom.operators.skew import HotKeys
from riskloom.plans.catalog import JOBS
from riskloom.plans.statements import load_statement
from riskloom.sources import batch_tables
from riskloom.sources.csv_files import CsvExports
from riskloom.streaming.alerts import stream_rapid_alerts
from riskloom.streaming.history import HistoryTable
from riskloom.streaming.ingest import stream_csv_ingest
from riskloom.streaming.monitors import stream_account_actions, stream_daily_spikes
from riskloom.streaming.runner import Pace
from tests.builders import EARLY, arrow_table, make_export_lines, make_payments
from tests.comparison import assert_same_rows, run_sql, values

SINGLE_BATCH_TRIGGER = Pace(batches=1)


def deliver_files(source, **tables: list[dict]) -> None:
    """Add a Parquet file to each table's directory, renaming it into place so Spark never sees a partial file."""
    for table, rows in tables.items():
        table_dir = source / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(table, rows), table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


def run_until_crash(monkeypatch, run_stream) -> None:
    """Run a stream and inject a failure after its first write, before Spark commits the batch."""
    original_write = batch_tables.write_complete

    def write_then_crash(df, path):
        original_write(df, path)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(batch_tables, "write_complete", write_then_crash)
        run_stream()


def test_ingest_is_exactly_once_after_crash_between_table_writes(
    spark, make_source, tmp_path, monkeypatch
):
    # The malformed line is synthetic test data.
    valid = "," * 12 + "2.50" + "," * 5
    malformed = '"open quote'
    source = make_source(
        csv_lines=make_export_lines(
            "fact_transactions", {"a.csv": [valid, malformed] * 4, "b.csv": []}
        )
    )
    run_until_crash(monkeypatch, lambda: stream_csv_ingest(spark, source, tmp_path))

    for _ in range(2):
        files_df = stream_csv_ingest(spark, source, tmp_path)
        file_stats = values(
            files_df,
            "file_name",
            "accepted_rows",
            "quarantined_rows",
            "accepted_volume",
        )
        assert file_stats == [("a.csv", 4, 4, 10)]
    quarantine = pq.read_table(tmp_path / "csv_ingest" / "quarantine")
    assert values(quarantine, "reason", "line_text") == [("malformed", malformed)] * 4
    assert set(values(quarantine, "batch")) == {0, 1, 2}


def test_ingest_picks_up_new_csv_files_in_directory(spark, tmp_path):
    export_dir = tmp_path / "exports"
    output = tmp_path / "output"
    export_dir.mkdir()
    # The malformed line is synthetic test data.
    valid = "," * 12 + "2.50" + "," * 5
    malformed = "too,few"
    (export_dir / "dim_merchant.csv").write_text("header\n1,Shop,,0,,\n")
    for name, lines in {
        "fact_transactions_1.csv": [valid, valid],
        "fact_transactions_2.csv": [valid, malformed],
    }.items():
        (export_dir / name).write_text("\n".join(["header", *lines]))
        files_df = stream_csv_ingest(spark, CsvExports(spark, export_dir), output)

    assert values(
        files_df.orderBy("file_name"), "accepted_rows", "quarantined_rows"
    ) == [(2, 0), (1, 1)]
    assert values(
        pq.read_table(output / "csv_ingest" / "quarantine"), "line_no", "line_text"
    ) == [(3, malformed)]


def test_replay_rejects_changed_source_table(spark, make_source, tmp_path):
    stream_daily_spikes(
        spark, make_source(fact_transactions=make_payments(1)), tmp_path
    )
    with pytest.raises(ValueError, match="has changed"):
        stream_daily_spikes(
            spark, make_source(fact_transactions=make_payments(2)), tmp_path
        )


def test_late_row_rewrites_only_its_day_and_next_six_days(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    daily_rows = [
        {"transaction_date": EARLY.replace(day=day), "amount_usd": "10"}
        for day in range(1, 15)
    ]
    deliver_files(source, fact_transactions=daily_rows)
    stream_daily_spikes(spark, source, output)
    deliver_files(source, fact_transactions=[daily_rows[3]] * 9)

    spikes_df = stream_daily_spikes(spark, source, output).filter(
        "spike_flag = 'Spike Detected'"
    )
    assert values(spikes_df, "transaction_date") == [EARLY.replace(day=4)]
    rewritten = pq.read_table(output / "daily_spikes" / "days" / "changes" / "batch=1")
    assert sorted(day.day for day in values(rewritten, "transaction_date")) == list(
        range(4, 11)
    )


def test_account_action_is_downgraded_when_unflagged_rows_arrive(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    deliver_files(
        source, fact_transactions=make_payments(10, is_flagged=1, amount_usd="100")
    )
    assert values(
        stream_account_actions(spark, source, output), "recommended_actions"
    ) == ["ESCALATE TO COMPLIANCE"]
    deliver_files(source, fact_transactions=make_payments(30, is_flagged=0))
    assert values(
        stream_account_actions(spark, source, output), "recommended_actions"
    ) == ["FLAG FOR REVIEW"]
    deliver_files(source, fact_transactions=make_payments(is_flagged=-1))
    assert stream_account_actions(spark, source, output).isEmpty()


def run_while_delivering(spark, job, source, output, transactions: list[dict]):
    """Start a stream, add a file once the existing input is processed, and stop after processing the new file."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source, output, pace=Pace(every="1 second"))
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver_files(source, fact_transactions=transactions)
            query.processAllAvailable()
        finally:
            query.stop()
    return future.result()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = tmp_path / "source"
    new_rows = make_payments(3, transaction_date=EARLY)
    deliver_files(source, fact_transactions=make_payments(2, transaction_date=EARLY))
    daily_df = run_while_delivering(
        spark, stream_daily_spikes, source, tmp_path / "output", new_rows
    )
    assert values(daily_df, "total_transactions") == [5]


@pytest.mark.parametrize("name", ["stream_rule_alerts", "stream_watchlist"])
def test_merchant_key_that_becomes_hot_mid_stream_is_salted(
    spark, tmp_path, monkeypatch, without_broadcast, name
):
    source = tmp_path / "source"
    merchant = {"merchant_key": 1, "is_shell_merchant": 1}
    deliver_files(
        source,
        fact_transactions=[],
        dim_merchant=[merchant],
        dim_account=[],
        dim_customer=[],
        dim_location=[],
    )
    salted, original_scatter = [], HotKeys.scatter
    monkeypatch.setattr(
        HotKeys,
        "scatter",
        lambda self, df: salted.append(self) or original_scatter(self, df),
    )

    rows = [
        {
            "transaction_id": str(n % 90),
            "customer_key": n,
            "merchant_key": n % 3 and n or 1,
        }
        for n in range(300)
    ]
    result_df = run_while_delivering(
        spark, JOBS[name], source, tmp_path / "output", rows
    )
    assert_same_rows(result_df, run_sql(load_statement(name), source))
    assert [
        values(hot_keys._pieces, "hot_key")
        for hot_keys in salted
        if hot_keys.key == "merchant_key"
    ] == [[1]]


@pytest.mark.parametrize(
    "name", ["stream_rule_alerts", "stream_rapid_alerts", "stream_late_flags"]
)
def test_rows_scanned_for_late_data_do_not_grow_with_history_size(
    spark, tmp_path, monkeypatch, name
):
    today = datetime(2024, 9, 1, 12)
    scanned_files = set()
    original_recall = HistoryTable.recall

    def recall_spy(*args, **kwargs):
        history_df = original_recall(*args, **kwargs)
        scanned_files.update(history_df.inputFiles())
        return history_df

    def make_tables(*days_ago: int) -> dict[str, list[dict]]:
        times = {
            10 * day + n: today - timedelta(days=day, minutes=n)
            for day in days_ago
            for n in range(6)
        }
        base = {"customer_key": 1, "merchant_key": 1}
        return {
            "fact_transactions": [
                base | {"transaction_key": key, "transaction_datetime": times[key]}
                for key in times
            ],
            "transaction_updates": [
                {
                    "update_id": key,
                    "transaction_key": key + 10,
                    "is_flagged": 1,
                    "received_at": times[key],
                }
                for key in times
            ],
        }

    def count_scanned_rows(history_days: list[int]) -> int:
        source = tmp_path / f"source{len(history_days)}"
        output = tmp_path / f"output{len(history_days)}"
        deliver_files(
            source,
            dim_merchant=[{"merchant_key": 1, "is_shell_merchant": 1}],
            dim_account=[],
            dim_location=[],
        )
        for days_ago in (history_days, [0, 100]):
            scanned_files.clear()
            deliver_files(source, **make_tables(*days_ago))
            result_df = JOBS[name](spark, source, output, pace=SINGLE_BATCH_TRIGGER)
        assert_same_rows(result_df, run_sql(load_statement(name), source))
        return sum(
            pq.read_metadata(urlparse(file).path).num_rows for file in scanned_files
        )

    monkeypatch.setattr(HistoryTable, "recall", recall_spy)
    base_days = [1, 2, 100, 101]
    assert (
        0
        < count_scanned_rows(base_days)
        == count_scanned_rows([*base_days, *range(42, 60), *range(150, 168)])
    )


def test_late_row_merges_two_multi_day_runs(spark, tmp_path):
    source = tmp_path / "source"
    start = datetime(2024, 1, 1)
    rows = [
        {"customer_key": 1, "transaction_datetime": start + timedelta(hours=hour)}
        for hour in range(400)
    ]
    for batch, expected in (
        (rows[:250] + rows[251:], (397, 2, 250)),
        ([rows[250], rows[125]], (400, 1, 401)),
    ):
        deliver_files(source, fact_transactions=batch)
        alerts_df = stream_rapid_alerts(spark, source, tmp_path / "output")
        assert values(alerts_df, "rapid_pairs", "rapid_runs", "longest_run") == [
            expected
        ]


def test_run_detection_keeps_partition_size_bounded_as_batches_grow(
    spark, tmp_path, monkeypatch
):
    source, partition_sizes = tmp_path / "source", []

    def with_run_start_spy(spans_df, *args):
        partition_sizes.extend(
            values(spans_df.groupBy(spark_partition_id()).count(), "count")
        )
        return with_run_start(spans_df, *args)

    monkeypatch.setattr("riskloom.streaming.alerts.with_run_start", with_run_start_spy)
    monkeypatch.setattr("riskloom.streaming.alerts.SPANS_PER_TASK", 100, raising=False)
    for num_keys, minute in ((1_000, 0), (3_000, 30)):
        ts = datetime(2024, 1, 1, 12, minute)
        rows = [
            row
            for key in range(num_keys)
            for row in make_payments(3, customer_key=key, transaction_datetime=ts)
        ]
        deliver_files(source, fact_transactions=rows)
        alerts_df = stream_rapid_alerts(
            spark, source, tmp_path / "output", pace=SINGLE_BATCH_TRIGGER
        )
    assert (
        values(alerts_df, "rapid_pairs", "rapid_runs", "longest_run")
        == [(5, 1, 6)] * 1_000
    )
    assert sum(partition_sizes) == 5_000 and max(partition_sizes) <= 200


@pytest.mark.parametrize("key", ["id", "7L"])
def test_large_single_day_batch_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch, tasks_of, key
):
    monkeypatch.setattr("riskloom.streaming.history.ROWS_PER_TASK", 100, raising=False)
    df = spark.range(2_000).selectExpr(f"{key} AS key", "id AS micros")
    history = HistoryTable(spark, str(tmp_path), df.schema, col("micros"), "key")
    for _ in range(2):
        tasks = tasks_of(lambda: history.record(df, 0))
        assert max(task["Output Metrics"]["Records Written"] for task in tasks) <= 200
        assert_same_rows(history.recall([0], before=1), df)
