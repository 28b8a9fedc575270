"""Tests for the scorecard, watchlist history and case file export."""

import calendar
import json
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from riskloom.plans.statements import load_statement
from riskloom.policy import SCORECARD, Bands
from riskloom.scoring.cases import customer_case_files
from riskloom.scoring.signals import POINTS, SIGNALS
from riskloom.scoring.watchlist import (
    customer_watchlist,
    tier_migration,
    tier_summary,
    watchlist_history,
)
from tests.builders import EARLY, LATE, make_payments, read_rows
from tests.comparison import assert_same_rows, records, run_sql, values

DIMENSIONS = {
    "dim_customer": [{"customer_key": 1, "kyc_status": "Expired"}],
    "dim_merchant": [{"merchant_key": 1, "is_shell_merchant": 1}],
    "dim_location": [{"location_key": 1, "is_high_risk_country": 1}],
}


def make_takeover_transactions(
    customer_key: int | None, rows_per_period: int = 4
) -> list[dict]:
    """Build transactions that trigger all four behaviour signals."""
    risk_attrs = {
        "customer_key": customer_key,
        "merchant_key": 1,
        "location_key": 1,
        "is_off_hours": 1,
    }
    baseline_rows = make_payments(
        rows_per_period, **risk_attrs, transaction_date=EARLY, amount_usd="1"
    )
    return baseline_rows + make_payments(
        rows_per_period, **risk_attrs, transaction_date=LATE, amount_usd="10"
    )


def test_scores_range_from_4_to_100(spark, make_source):
    rows = (
        make_takeover_transactions(1)
        + make_takeover_transactions(2, rows_per_period=3)
        + make_takeover_transactions(None)
        + make_payments(customer_key=3)
    )
    watchlist = records(
        customer_watchlist(spark, make_source(fact_transactions=rows, **DIMENSIONS))
    )

    assert values(watchlist, "customer_key", *POINTS, "risk_tier") == [
        (1, 25, 25, 20, 20, 10, "CRITICAL"),
        (2, 25, 0, 20, 20, 0, "HIGH"),
        (None, 25, 0, 1, 0, 0, "LOW"),
        (3, 3, 0, 1, 0, 0, "LOW"),
    ]
    assert values(watchlist, *SIGNALS)[2:] == [
        (100, None, None, None),
        (None, None, None, None),
    ]
    assert [str(value) for value in values(watchlist, "risk_percentile")] == [
        "100.00",
        "66.67",
        "33.33",
        "0.00",
    ]


def test_spend_multiplier_compares_sums_not_means(spark, make_source):
    rows = make_payments(4, customer_key=1, transaction_date=EARLY, amount_usd="5")
    rows += make_payments(8, customer_key=1, transaction_date=LATE, amount_usd="5")
    watchlist_df = customer_watchlist(spark, make_source(fact_transactions=rows))
    assert values(watchlist_df, "spend_multiplier", "risk_percentile") == [(2, 0)]


def test_rerun_with_new_scorecard_overwrites_watchlist(spark, make_source, tmp_path):
    source = make_source(fact_transactions=make_takeover_transactions(1), **DIMENSIONS)
    customer_watchlist(spark, source, tmp_path)
    lenient_scorecard = replace(
        SCORECARD, cutoff=EARLY, off_hours=Bands((), 0), kyc_status=()
    )
    customer_watchlist(spark, source, tmp_path, scorecard=lenient_scorecard)
    assert values(
        read_rows(tmp_path, "customer_watchlist"), "total_risk_score", "risk_tier"
    ) == [(40, "MEDUIM")]


def test_tier_summary_lists_the_medium_tier_last(spark, sample):
    assert values(tier_summary(spark, sample), "risk_tier") == [
        "CRITICAL",
        "HIGH",
        "LOW",
        "MEDUIM",
    ]


def test_history_matches_full_rebuild_at_every_month_end(spark, awkward):
    days = set(values(read_rows(awkward, "fact_transactions"), "transaction_date")) - {
        None
    }
    expected, previous_tiers = [], {}
    for month_end in sorted(
        {day.replace(day=calendar.monthrange(day.year, day.month)[1]) for day in days}
    ):
        as_of_sql = (
            f"FROM main.fact_transactions WHERE transaction_date <= DATE '{month_end}'"
        )
        scores = run_sql(
            f"WITH fact_transactions AS ({as_of_sql}) FROM ({load_statement('customer_scores')})",
            awkward,
        )
        for key, score, tier in values(
            scores, "customer_key", "total_risk_score", "risk_tier"
        ):
            expected.append(
                {
                    "as_of_date": month_end,
                    "customer_key": key,
                    "total_risk_score": score,
                }
                | {"risk_tier": tier, "previous_tier": previous_tiers.get(key)}
            )
            previous_tiers[key] = tier
    assert_same_rows(watchlist_history(spark, awkward), expected)


def test_tier_migration_counts_transitions_in_history(spark, awkward):
    key_cols = ("as_of_date", "previous_tier", "risk_tier")
    history = values(watchlist_history(spark, awkward), *key_cols)
    transitions = Counter(history)
    cohort_sizes = Counter(row[:2] for row in history)
    actual = {
        row[:3]: row[3:]
        for row in values(
            tier_migration(spark, awkward), *key_cols, "customers", "moved_pct"
        )
    }

    assert actual.keys() == transitions.keys() and any(
        before not in (None, after) for _, before, after in transitions
    )
    for key, (customer_count, moved_pct) in actual.items():
        assert customer_count == transitions[key]
        assert float(moved_pct) == pytest.approx(
            100 * customer_count / cohort_sizes[key[:2]], abs=0.0051
        )


def test_case_files_are_json_records_that_overwrite_previous_export(
    spark, make_source, tmp_path
):
    event_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    flagged = make_payments(
        customer_key=1,
        account_key=7,
        is_flagged=1,
        amount_usd="12.50",
        transaction_datetime=event_time,
    )
    for rows in (
        make_takeover_transactions(2),
        make_takeover_transactions(1) + flagged,
    ):
        customer_case_files(
            spark, make_source(fact_transactions=rows, **DIMENSIONS), tmp_path
        )

    part_files = (tmp_path / "customer_case_files.json").glob("part-*")
    (case,) = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert (
        case["customer_key"],
        case["account_keys"],
        case["shell_merchant_keys"],
    ) == (1, [7], [1])
    assert case["largest_flagged"] == [
        {
            "transaction_id": None,
            "transaction_datetime": event_time.isoformat(),
            "amount_usd": 12.5,
        }
    ]
