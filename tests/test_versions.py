"""Tests for transaction version history and point-in-time queries on the fact table."""

from datetime import datetime, timedelta

from riskloom.etl.versions import transaction_versions, transactions_as_of
from riskloom.plans.statements import load_statement
from tests.builders import read_rows
from tests.comparison import assert_same_rows, run_sql, values

# Timestamps around the DST transition, when the session time zone skips the 02:00 hour.
ONE, TWO, THREE, FOUR, FIVE = (datetime(2024, 3, 10, hour, 30) for hour in range(1, 6))


def update(update_id: int, received_at: datetime, is_deleted: int = 0) -> dict:
    return {
        "transaction_key": 1,
        "update_id": update_id,
        "received_at": received_at,
        "is_deleted": is_deleted,
    }


def test_stale_updates_are_ignored_and_deletion_leaves_validity_gap(
    spark, make_source, tmp_path
):
    min_id, max_id = -(2**63), 2**63 - 1
    stale = update(1, FOUR)
    simultaneous = update(2, TWO)
    deletion = update(4, THREE, is_deleted=1)
    updates = [
        update(min_id, ONE),
        stale,
        simultaneous,
        *[update(3, TWO)] * 2,
        deletion,
        update(max_id, FIVE),
    ]
    source = make_source(
        fact_transactions=[{"transaction_key": 1}], transaction_updates=updates
    )
    versions_df = transaction_versions(spark, source, tmp_path).orderBy("update_id")
    assert values(versions_df, "update_id", "valid_from", "valid_to") == [
        (None, None, ONE),
        (min_id, ONE, TWO),
        (3, TWO, THREE),
        (max_id, FIVE, None),
    ]
    assert [
        transactions_as_of(spark, tmp_path, as_of).count()
        for as_of in (TWO, THREE, FIVE)
    ] == [1, 0, 1]


def test_as_of_query_matches_upsert_of_updates_received_by_timestamp(
    spark, awkward, tmp_path
):
    for _ in range(2):
        transaction_versions(spark, awkward, tmp_path)
    timestamps = sorted(
        values(read_rows(awkward, "transaction_updates"), "received_at")
    )
    median = timestamps[len(timestamps) // 2]
    for as_of in (
        timestamps[0] - timedelta(days=1),
        median - timedelta(microseconds=1),
        median,
        timestamps[-1],
    ):
        subquery = (
            f"FROM (FROM transaction_updates WHERE received_at <= TIMESTAMP '{as_of}')"
        )
        expected = run_sql(
            load_statement("transactions_upsert").replace(
                "FROM transaction_updates", subquery
            ),
            awkward,
        )
        assert_same_rows(
            transactions_as_of(spark, tmp_path, as_of), expected, where=str(as_of)
        )
