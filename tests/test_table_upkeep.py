"""Tests for table maintenance: upserts, out-of-order corrections and idempotent reruns."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from riskloom.etl import corrections
from riskloom.etl.corrections import (
    TransactionStore,
    transactions_upsert,
    watchlist_refresh,
)
from riskloom.etl.curated import (
    enriched_transactions,
    transactions_dedup,
    warehouse_by_customer,
)
from riskloom.operators.rows import literal_rows
from riskloom.plans.statements import load_statement
from riskloom.session import session_settings
from riskloom.sources import batch_tables
from riskloom.sources.batch_tables import AppendTable, UpsertTable
from riskloom.sources.schemas import WAREHOUSE_TABLES
from riskloom.sources.warehouse import Warehouse
from tests.builders import arrow_table, read_rows
from tests.comparison import assert_same_rows, run_sql, values

COLUMNS = "key int, value string"


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(COLUMNS))
    df = literal_rows(spark, [(1, "half")], COLUMNS)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        str(tmp_path / "batch=0")
    )
    assert table.read().isEmpty()

    for value in ("first", "replayed"):
        table.append(literal_rows(spark, [(1, value)], COLUMNS), 0)
    assert values(table.read(), "value") == ["first"]


def test_upserts_replace_and_delete_by_key_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(COLUMNS),
        ["key"],
        live="value != 'gone'",
    )
    table.replace(
        literal_rows(
            spark, [(1, "kept"), (2, "old"), (3, "old"), (None, "old")], COLUMNS
        )
    )
    table.upsert(literal_rows(spark, [(2, "interim"), (3, "gone")], COLUMNS), 9)
    table.upsert(literal_rows(spark, [(2, "new"), (None, "new")], COLUMNS), 10)

    expected = [
        {"key": 1, "value": "kept"},
        {"key": 2, "value": "new"},
        {"key": None, "value": "new"},
    ]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert table.snapshots.batches() == [0, 10]
    assert_same_rows(table.read(), expected)


def test_small_upserts_skip_compaction_and_superseded_folders_are_not_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_AFTER_BATCHES", 1)
    table = UpsertTable(spark, str(tmp_path), StructType.fromDDL(COLUMNS), ["key"])
    for batch_id, num_rows in enumerate([5_000, 1, 1, 6_000, 9_000]):
        df = spark.range(num_rows, numPartitions=1).selectExpr(
            "int(id) AS key", f"sha(id || '/{batch_id}') AS value"
        )
        table.upsert(df, batch_id)
    assert table.snapshots.batches() == [0, 3, 4]
    assert table.superseded() == [
        table.snapshots.folder(0),
        *map(table.changes.folder, range(4)),
    ]
    input_files = table.read().inputFiles() + table.read(before=4).inputFiles()
    assert not any(
        folder in path for folder in table.superseded() for path in input_files
    )


def get_file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_merge_is_order_independent_and_recovers_from_crash(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(corrections, "ROWS_PER_RANGE", 200)
    updates = read_rows(awkward, "transaction_updates")
    random.Random(0).shuffle(updates)
    schema = Warehouse(spark, awkward).updates.schema
    batches = [
        spark.createDataFrame(arrow_table("transaction_updates", updates[i::3]), schema)
        for i in range(3)
    ]
    store = TransactionStore(spark, str(tmp_path))
    store.create(Warehouse(spark, awkward).transactions, batches[0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(batch_tables, "write_complete", lambda *_: 1 / 0)
        store.merge(batches[1])
    for i in (2, 0):
        store.merge(batches[i])
    assert_same_rows(
        store.transactions(), run_sql(load_statement("transactions_upsert"), awkward)
    )


def test_merge_rewrites_only_affected_partition_and_rerun_is_noop(
    spark, make_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(corrections, "ROWS_PER_RANGE", 10)
    rows = [{"transaction_key": key} for key in [*range(30), None]]
    transactions_upsert(spark, make_source(fact_transactions=rows), tmp_path)
    initial_mtimes = get_file_mtimes(tmp_path / "fact_transactions.parquet")

    source = make_source(
        transaction_updates=[
            {"update_id": 1, "transaction_key": 15, "status": "Reversed"}
        ]
    )
    transactions_upsert(spark, source, tmp_path)
    merged_mtimes = get_file_mtimes(tmp_path)
    assert {
        path.parent.name for path in initial_mtimes.keys() - merged_mtimes.keys()
    } == {"key_range=1"}
    assert Counter(values(transactions_upsert(spark, source, tmp_path), "status")) == {
        None: 30,
        "Reversed": 1,
    }
    assert get_file_mtimes(tmp_path) == merged_mtimes

    deletions = [
        {"update_id": 2 + key, "transaction_key": key, "is_deleted": 1}
        for key in range(19, 30)
    ]
    remaining_df = transactions_upsert(
        spark, make_source(transaction_updates=deletions), tmp_path
    )
    assert Counter(values(remaining_df, "transaction_key")) == Counter(
        [*range(19), None]
    )


def test_refresh_is_incremental_until_warehouse_changes(
    spark, awkward, tmp_path, monkeypatch
):
    feed = tmp_path / "feed"
    output = tmp_path / "output"
    updates = read_rows(awkward, "transaction_updates")
    feed.mkdir()
    score_calls = []
    original_scores = corrections.customer_scores
    monkeypatch.setattr(
        corrections,
        "customer_scores",
        lambda *args: score_calls.append(1) or original_scores(*args),
    )

    def refresh(update_rows: list[dict]):
        pq.write_table(
            arrow_table("transaction_updates", update_rows),
            feed / "transaction_updates.parquet",
        )
        return watchlist_refresh(spark, [feed, awkward], output)

    refresh(updates[0::3])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "upsert", lambda *_: 1 / 0)
        refresh(updates[1::3])
    expected = run_sql(load_statement("watchlist_refresh"), awkward)
    assert_same_rows(refresh(updates), expected)
    mtimes = get_file_mtimes(output)
    assert_same_rows(refresh(updates), expected)
    assert get_file_mtimes(output) == mtimes and len(score_calls) == 1

    pq.write_table(
        arrow_table("fact_transactions", [{"customer_key": 808}]),
        feed / "fact_transactions.parquet",
    )
    assert values(refresh([]), "customer_key", "movement") == [(808, "same")]


def test_stale_update_in_later_run_does_not_undo_deletion(spark, make_source, tmp_path):
    def upsert_and_get_statuses(update_id: int, is_deleted: int, status: str) -> list:
        update = {
            "update_id": update_id,
            "is_deleted": is_deleted,
            "transaction_key": 1,
            "status": status,
        }
        source = make_source(
            fact_transactions=[{"transaction_key": 1}] * 2, transaction_updates=[update]
        )
        return values(transactions_upsert(spark, source, tmp_path), "status")

    assert upsert_and_get_statuses(5, 1, "deleted") == []
    assert upsert_and_get_statuses(4, 0, "stale") == []
    assert upsert_and_get_statuses(6, 0, "revived") == ["revived"]


def test_refresh_handles_transaction_reassigned_to_another_customer(
    spark, make_source, tmp_path
):
    source = make_source(
        fact_transactions=[
            {"transaction_key": key, "customer_key": key, "is_off_hours": 0}
            for key in (1, 2, 3)
        ],
        transaction_updates=[
            {"update_id": 1, "is_deleted": 0, "transaction_key": 1, "customer_key": 4},
            {
                "update_id": 2,
                "is_deleted": 0,
                "transaction_key": 2,
                "customer_key": 2,
                "is_off_hours": 1,
            },
        ],
    )
    for _ in range(2):
        movements = dict(
            values(
                watchlist_refresh(spark, source, tmp_path), "customer_key", "movement"
            )
        )
        assert movements == {1: "gone", 2: "up", 3: "same", 4: "new"}


def test_deduplication_is_idempotent(spark, awkward):
    deduped_df = transactions_dedup(spark, awkward)
    assert sum(values(deduped_df, "copies")) == len(
        read_rows(awkward, "fact_transactions")
    )
    assert_same_rows(
        transactions_dedup(spark, {"fact_transactions": deduped_df}).drop("copies"),
        deduped_df.drop("copies"),
    )


def test_enriched_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, awkward, make_source, tmp_path
):
    months = set(
        values(enriched_transactions(spark, awkward, tmp_path), "transaction_month")
    )
    assert None in months
    assert len(
        list((tmp_path / "enriched_transactions.parquet").glob("transaction_month=*"))
    ) == len(months)
    assert (
        enriched_transactions(
            spark, make_source(fact_transactions=[{}]), tmp_path
        ).count()
        == 1
    )


def test_warehouse_by_customer_preserves_rows_and_sorts_by_customer_key(
    spark, flooded, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            warehouse_by_customer(spark, flooded, tmp_path),
            read_rows(flooded, "fact_transactions"),
        )
    for table in WAREHOUSE_TABLES:
        assert_same_rows(read_rows(tmp_path, table), read_rows(flooded, table))

    files = sorted((tmp_path / "fact_transactions.parquet").glob("part-*"))
    keys = [
        key
        for file in files
        for key in values(pq.read_table(file), "customer_key")
        if key is not None
    ]
    assert len(files) > 1 and keys == sorted(keys)


@pytest.mark.parametrize("job", [transactions_upsert, transactions_dedup])
@pytest.mark.parametrize("broadcast_limit", ["10m", "2k"])
def test_unchanged_rows_are_not_shuffled(
    spark, make_source, tasks_of, monkeypatch, job, broadcast_limit
):
    monkeypatch.setattr(corrections, "MIN_ROWS_PER_FILE", 1_000, raising=False)
    # Use random synthetic statuses so that compression cannot hide the shuffle size.
    rng, width = random.Random(0), 200
    rows = [
        {
            "transaction_key": key,
            "transaction_id": f"T{key % 9_900}",
            "status": rng.randbytes(width // 2).hex(),
        }
        for key in range(10_000)
    ]
    updates = [
        row | {"update_id": i, "is_deleted": i % 2} for i, row in enumerate(rows[::25])
    ]
    source = make_source(fact_transactions=[*rows, {}, {}], transaction_updates=updates)
    results = []
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        tasks = tasks_of(lambda: results.append(job(spark, source)))
    assert_same_rows(*results, run_sql(load_statement(job.__name__), source))
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < len(rows) * width / 2
    )


def test_merge_is_correct_when_updated_keys_exceed_broadcast_threshold(
    spark, make_source, tmp_path
):
    rows = [{"transaction_key": key} for key in [*range(300), 7, 8, None]]
    updates = [
        {"update_id": key, "transaction_key": key, "is_deleted": key % 2}
        for key in range(0, 400, 7)
    ]
    source = make_source(fact_transactions=rows, transaction_updates=updates)
    transactions_upsert(spark, make_source(fact_transactions=rows), tmp_path)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64"}):
        merged_df = transactions_upsert(spark, source, tmp_path)
    assert_same_rows(merged_df, run_sql(load_statement("transactions_upsert"), source))
