"""Test that every job with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from riskloom.plans.catalog import JOBS
from riskloom.plans.statements import load_statement, statement_files
from riskloom.session import run_concurrently
from tests.comparison import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]

# Together, these jobs cover every hot-key splitting strategy in the library.
SKEW_HANDLING_JOBS = [
    "account_actions",
    "compromise_points",
    "country_hops",
    "customer_amount_outliers",
    "customer_watchlist",
    "enriched_transactions",
    "fraud_rule_mining",
    "freeze_candidates",
    "merchant_risk",
    "rapid_bursts",
    "rapid_transactions",
    "rule_overlap",
    "shell_merchant_overlap",
    "stream_late_flags",
    "stream_rule_alerts",
    "stream_watchlist",
    "transaction_lookback",
    "transaction_versions",
    "transactions_dedup",
    "transactions_upsert",
    "velocity_windows",
    "zscore_outliers",
]


def assert_matches_statement(spark, name: str, *sources) -> None:
    def compare(source) -> None:
        assert_same_rows(
            JOBS[name](spark, source),
            run_sql(load_statement(name), source),
            where=source.name,
        )

    run_concurrently(spark, compare, sources)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, sample, awkward, empty):
    assert_matches_statement(spark, name, sample, awkward, empty)


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_job_matches_reference_sql_when_hot_keys_are_split(
    spark, name, awkward, flooded, without_broadcast
):
    assert_matches_statement(spark, name, awkward, flooded)
