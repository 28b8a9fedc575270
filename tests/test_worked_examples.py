"""Tests against hand-calculated results for small synthetic datasets, covering both sides of every threshold."""

from datetime import date, datetime, timedelta

import pytest

from riskloom.plans.catalog import JOBS
from riskloom.streaming.runner import Pace
from tests.builders import EARLY, LATE, make_payments, write_tables
from tests.comparison import records

NOON = datetime(2024, 5, 1, 12)
TICK = timedelta(microseconds=1)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def run_job_as_text(
    spark, job: str, source, *columns: str, where: str = "true", **options
) -> list[str]:
    """Run a job and return its rows as sorted strings, rendering nulls as dashes."""
    rows = records(
        JOBS[job](spark, source, **options).filter(where).select(*columns or "*")
    )
    return sorted(
        " ".join("-" if value is None else str(value) for value in row.values())
        for row in rows
    )


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    """Write six transactions, including a duplicate, a mostly null row and a refund.

    The first merchant and location are duplicated in their dimension tables.
    """
    transactions = table(
        "transaction_id key channel amount_usd is_flagged fraud_type is_off_hours status transaction_date hour",
        *[("T1", 1, "Web", "100", 1, "Takeover", 1, "Completed", EARLY, 2)] * 2,
        ("T2", 2, "Web", "50.01", 0, None, 0, "Completed", LATE, 8),
        ("T3", 2, "ATM", "30", 1, "Takeover", 0, "Failed", LATE, 19),
        ("T4", None, "ATM", None, None, None, None, None, None, None),
        (None, 3, "ATM", "-10", 1, None, 0, "Reversed", LATE, 12),
    )
    for row in transactions:
        row |= dict.fromkeys(
            ("customer_key", "account_key", "merchant_key", "location_key"),
            row.pop("key"),
        )
        row["transaction_hour"] = row.pop("hour")
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        fact_transactions=transactions,
        dim_customer=table("customer_key location_key", (1, 3), (2, 3), (3, 3)),
        dim_account=table(
            "account_key customer_key account_status",
            (1, 1, " CLOSED "),
            (2, 2, "Frozen"),
            (3, 9, "Active"),
        ),
        dim_merchant=table(
            "merchant_key merchant_name is_shell_merchant",
            *[(1, "Front", 1)] * 2,
            (2, "Back", 1),
            (4, "Shop", 0),
        ),
        dim_location=table(
            "location_key country is_high_risk_country",
            *[(1, "Aldor", 1)] * 2,
            (2, "Brenn", 1),
            (3, "Cyrr", 0),
        ),
    )


LEDGER_RESULTS = {
    "portfolio_stats": ["6 4 3 3 270.01 54.00 -10.00 100.00 47.22"],
    "fraud_summary": ["6 4 66.67 270.01 220.00 81.48 55.00"],
    "headline_kpis": ["6 4 270.01 220.00 81.48 66.67 0 1 1"],
    "channel_share": [
        "ATM 3 2 20.00 10.00 50.00 7.41",
        "Web 3 2 250.01 83.34 50.00 92.59",
    ],
    "channel_risk": [
        "ATM 2 3 2 66.67 20.00 20.00 100.00 10.00 0",
        "Web 2 3 2 66.67 250.01 200.00 80.00 83.34 2",
    ],
    "country_risk": [
        "- No 1 0 - - - -",
        "Aldor Yes 4 1 4 100.00 400.00 85.10",
        "Brenn Yes 2 1 1 50.00 80.01 17.02",
        "Cyrr No 1 1 1 100.00 -10.00 -2.13",
    ],
    "high_risk_country_share": ["Aldor 2 200.00 74.07 200.00 74.07"],
    "shell_merchant_flows": [
        "Back - - Brenn Yes ATM 1 1 30.00 30.00",
        "Back - - Brenn Yes Web 1 1 50.01 50.01",
        "Front - - Aldor Yes Web 8 1 800.00 100.00",
    ],
    "fraud_type_impact": [
        "- 1 1 -10.00 -10.00 -4.55",
        "Takeover 3 2 230.00 76.67 104.55",
    ],
    "fraud_loss_by_status": [
        "- -10.00 0.00 0.00 -10.00 0.00 0.00",
        "Takeover 230.00 200.00 30.00 0.00 0.00 86.96",
    ],
    "account_status_breaches": [
        "closed Web 1 2 2 100.00 200.00 200.00",
        "frozen ATM 1 1 0 0.00 0.00 0.00",
        "frozen Web 1 1 1 100.00 50.01 0.00",
    ],
    "customer_period_profiles": [
        "1 early 4 100.00 0.00 100.00 0.00 0.00 1",
        "2 late 2 40.01 14.15 0.00 50.00 50.00 1",
        "3 late 1 -10.00 - 0.00 100.00 0.00 1",
    ],
    "key_integrity_audit": [
        "dim_account customer_key 3 0 1 1 0 1 3",
        "dim_customer location_key 3 0 0 0 1 2 3",
        "fact_transactions account_key 6 1 0 0 0 0 6",
        "fact_transactions customer_key 6 1 0 0 0 0 6",
        "fact_transactions date_key 6 6 0 0 0 0 6",
        "fact_transactions location_key 6 1 0 0 1 0 8",
        "fact_transactions merchant_key 6 1 1 1 1 1 8",
    ],
}


@pytest.mark.parametrize("job", LEDGER_RESULTS)
def test_job_matches_expected_ledger_results(spark, ledger, job):
    assert run_job_as_text(spark, job, ledger) == LEDGER_RESULTS[job]


def test_facet_volume_changes_sum_to_monthly_change(spark, ledger):
    assert run_job_as_text(
        spark, "volume_change_breakdown", ledger, where="facet = 'channel'"
    ) == [
        "2024-05 channel ATM 0.00 20.00 20.00 -15.39",
        "2024-05 channel Web 200.00 50.01 -149.99 115.39",
    ]


def test_cube_distinguishes_null_value_from_rolled_up_column(spark, ledger):
    assert run_job_as_text(
        spark, "fraud_exposure_cube", ledger, where="rolled_up >= 14"
    ) == [
        "14 - - - - 1 1 -10.00",
        "14 - - - Takeover 3 2 230.00",
        "15 - - - - 4 3 220.00",
    ]


@pytest.fixture(scope="module")
def suspects(tmp_path_factory):
    """Write accounts 1 to 7 at the freeze rule boundaries, and customers 11 to 14 scoring 49, 50, 68 and 70."""

    def make_account_txns(
        key: int, num_flagged: int, amount: str, num_unflagged: int = 0
    ) -> list[dict]:
        base = {"customer_key": key, "account_key": key}
        return make_payments(
            num_flagged, **base, is_flagged=1, amount_usd=amount
        ) + make_payments(num_unflagged, **base, is_flagged=0)

    def make_customer_txns(
        key: int, uses_shell_merchant: bool, num_high_risk: int
    ) -> list[dict]:
        base = {
            "customer_key": key,
            "merchant_key": int(uses_shell_merchant),
            "is_off_hours": 1,
            "amount_usd": "1000",
        }
        return make_payments(num_high_risk, **base, location_key=1) + make_payments(
            5 - num_high_risk, **base
        )

    rows = [
        *make_account_txns(1, 10, "5000"),
        *make_account_txns(2, 9, "6000"),
        *make_account_txns(3, 9, "5000") + make_account_txns(3, 1, "4999.99"),
        *make_account_txns(4, 14, "5000", num_unflagged=6),
        *make_account_txns(5, 13, "5000", num_unflagged=6),
        *make_account_txns(6, 1_402, "50", num_unflagged=601),
        *make_account_txns(7, 10, "5000")
        + make_payments(10, account_key=7, is_flagged=0),
        *make_customer_txns(11, False, 1)
        + make_customer_txns(12, True, 0)
        + make_customer_txns(13, True, 1)
        + make_customer_txns(14, True, 5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("suspects"),
        fact_transactions=rows,
        dim_customer=table(
            "customer_key kyc_status is_fraud_target",
            *[
                (11, "Expired", 1),
                (12, "Verified", 0),
                (12, "Pending", 0),
                (13, "Expired", None),
                (14, "Pending", 1),
            ],
        ),
        dim_account=table(
            "account_key account_status",
            *[(key, "Closed") for key in (1, 2, 3, 5, 6)],
            (4, "Active"),
        )
        + table(
            "account_key customer_key", (11, 11), (12, 12), (12, 12), (14, 14), (15, 14)
        ),
        dim_merchant=[{"merchant_key": 1, "is_shell_merchant": 1}],
        dim_location=[{"location_key": 1, "is_high_risk_country": 1}],
    )


SUSPECT_RESULTS = {
    "freeze_rule_comparison": [
        "1 True True False",
        "12 False False True",
        "14 False False True",
        "15 False False True",
        "2 True False False",
        "4 True True False",
        "6 False True False",
        "7 False True False",
    ],
    "closed_but_active": [
        "1 1 10 10 100.00 50000.00 -",
        "6 6 2003 1402 70.00 70100.00 -",
    ],
    "freeze_candidates": [
        "12 12 50 HIGH",
        "13 - 68 HIGH",
        "14 14 70 CRITICAL",
        "14 15 70 CRITICAL",
    ],
    "tier_volume_share": [
        "CRITICAL 1 5000.00 1.17",
        "HIGH 2 10000.00 2.33",
        "LOW 8 409099.99 95.34",
        "MEDUIM 1 5000.00 1.17",
    ],
    "score_backtest": [
        "49 3 2 1 0 66.67 100.00",
        "50 2 1 1 1 50.00 50.00",
        "70 1 1 0 1 100.00 50.00",
    ],
}


@pytest.mark.parametrize("job", SUSPECT_RESULTS)
def test_freeze_rules_and_tiers_at_their_thresholds(spark, suspects, job):
    assert run_job_as_text(spark, job, suspects) == SUSPECT_RESULTS[job]


def test_headline_kpis_count_freeze_accounts_using_dashboard_rule(spark, suspects):
    assert run_job_as_text(spark, "headline_kpis", suspects, "freeze_accounts") == ["3"]


def test_jobs_read_stored_watchlist_instead_of_transactions(spark, suspects, tmp_path):
    JOBS["customer_watchlist"](spark, suspects, tmp_path)
    dimensions = {
        name: spark.read.parquet(f"{suspects}/{name}.parquet")
        for name in ("dim_customer", "dim_account")
    }
    for job in ("freeze_candidates", "score_backtest"):
        assert (
            run_job_as_text(spark, job, dimensions, watchlist=tmp_path)
            == SUSPECT_RESULTS[job]
        )
    assert run_job_as_text(
        spark, "tier_summary", {}, watchlist=tmp_path
    ) == run_job_as_text(spark, "tier_summary", suspects)
    assert (
        run_job_as_text(
            spark, "learned_score_weights", dimensions, "examples", watchlist=tmp_path
        )
        == ["4"] * 6
    )
    assert run_job_as_text(
        spark, "customer_case_files", suspects, "customer_key", watchlist=tmp_path
    ) == ["12", "13", "14"]


def test_foreign_activity_requires_three_transactions_in_high_risk_foreign_country(
    spark, make_source
):
    visits = [
        (1, 1, 3, 5),
        (1, 2, 3, 7),
        (1, 3, 2, 1),
        (1, 4, 3, 1),
        (2, 1, 3, 1),
        (3, 1, 3, 1),
    ]
    rows = [
        {
            "customer_key": customer,
            "location_key": location,
            "amount_usd": "10",
            "transaction_hour": 4 + offset,
        }
        | {"transaction_date": date(2024, 1, first_day + offset)}
        for customer, location, count, first_day in visits
        for offset in range(count)
    ]
    source = make_source(
        fact_transactions=rows,
        dim_customer=table("customer_key country", (1, "Home"), (2, "A"), (3, None)),
        dim_location=table(
            "location_key country is_high_risk_country",
            *zip(range(1, 5), "ABCD", (1, 1, 1, 0)),
        ),
    )
    assert run_job_as_text(spark, "high_risk_foreign", source) == [
        "1 - Home A 1 3 30.00 10.00 1 33.33 2024-01-05 2024-01-07",
        "1 - Home B 1 3 30.00 10.00 1 33.33 2024-01-07 2024-01-09",
    ]
    assert run_job_as_text(spark, "foreign_country_spread", source) == [
        "1 2 2024-01-05 2024-01-09"
    ]


def test_derived_column_audit_skips_rows_with_null_inputs(spark, make_source):
    base = {
        "transaction_datetime": NOON.replace(hour=4),
        "account_key": 1,
        "date_key": 1,
        "is_off_hours": 1,
    }
    rows = table(
        "transaction_hour transaction_date customer_key is_flagged fraud_type",
        (4, LATE, 1, 1, "Takeover"),
        (5, EARLY, 3, 0, "Takeover"),
    )
    source = make_source(
        fact_transactions=[base | row for row in rows]
        + [{"is_flagged": 1, "account_key": 2, "customer_key": 1}, {}],
        dim_account=table(
            "account_key customer_key open_date",
            (1, 1, LATE),
            (1, 2, date.max),
            (2, None, None),
        ),
        dim_date=[{"date_key": 1, "full_date": LATE}],
    )
    rules = ("account_open", "account_owner", "date", "date_key", "hour", "off_hours")
    expected = ["fraud_type 3 2", *(f"{rule} 2 1" for rule in rules)]
    assert run_job_as_text(spark, "derived_column_audit", source) == sorted(expected)


def test_rapid_rule_includes_one_hour_boundary_and_flags_tied_timestamps(
    spark, make_source
):
    hour = timedelta(hours=1)
    rows = table(
        "customer_key transaction_datetime transaction_hour is_flagged amount_usd",
        (1, NOON, 0, 1, "1"),
        (1, NOON + hour, 1, 1, "2"),
        (1, NOON + 2 * hour + TICK, 5, 0, "4"),
        *[(2, NOON, 4, None, "8")] * 2,
        *[(None, NOON, None, 1, None)] * 2,
    )
    assert run_job_as_text(
        spark, "rule_overlap", make_source(fact_transactions=rows)
    ) == [
        "False False False False False 4 3 75.00 1.00",
        "True False False False True 3 1 33.33 2.00",
    ]


def test_country_hop_requires_different_country_within_one_hour_after_rounding(
    spark, make_source
):
    rounding_boundary = timedelta(hours=1, milliseconds=300)
    second_visits = [
        (1, 2, rounding_boundary - TICK),
        (2, 2, rounding_boundary),
        (3, 1, TICK),
    ]
    rows = [(customer, 1, NOON) for customer in (1, 2, 3)] + [
        (*visit, NOON + gap) for *visit, gap in second_visits
    ]
    source = make_source(
        fact_transactions=table(
            "customer_key location_key transaction_datetime", *rows
        ),
        dim_location=table("location_key country", (1, "Aldor"), (2, "Brenn")),
    )
    assert run_job_as_text(spark, "country_hops", source, "customer_key") == ["1"]


def test_nonzero_amount_is_outlier_among_ten_zeros_but_not_nine(spark, make_source):
    for num_zeros, expected in (
        (10, ["- False False 1 100.00 1100.00 3.02 3.02"]),
        (9, []),
    ):
        source = make_source(
            fact_transactions=make_payments(num_zeros, amount_usd="0")
            + make_payments(amount_usd="1100")
        )
        assert run_job_as_text(spark, "outlier_profile", source) == expected


def test_customer_outlier_requires_ten_prior_amounts_and_z_score_above_three(
    spark, make_source
):
    rows = []
    for customer, num_prior, amount in (
        (1, 11, "13.01"),
        (2, 11, "13"),
        (3, 9, "99"),
        (4, 10, "99"),
    ):
        prior_rows = [
            (customer, NOON, value) for value in (["9", "11"] * 5 + ["10"])[:num_prior]
        ]
        rows += table(
            "customer_key transaction_datetime amount_usd",
            *prior_rows,
            (customer, NOON + TICK, amount),
        )
    actual = run_job_as_text(
        spark,
        "customer_amount_outliers",
        make_source(fact_transactions=rows),
        "customer_key",
        "z_score",
    )
    assert actual == ["1 3.01", "4 84.76"]


def test_merchant_spikes_are_classified_by_rounded_ratio(spark, make_source):
    rows = []
    for merchant, cents in enumerate((14_949, 14_950, 19_949, 19_950)):
        daily_rows = (merchant, EARLY, f"{20_000 - cents}e-2"), (
            merchant,
            LATE,
            f"{cents}e-2",
        )
        rows += table("merchant_key transaction_date amount_usd", *daily_rows)
    actual = run_job_as_text(
        spark,
        "merchant_daily_spikes",
        make_source(fact_transactions=rows),
        "spike_ratio",
        "spike_flag",
    )
    assert actual == ["1.50 Elevated", "1.99 Elevated", "2.00 Spike Detected"]


def test_takeover_onset_breaks_ties_by_earliest_day_with_cent_precision(
    spark, make_source
):
    def make_daily_txns(customer: int, *daily_totals: tuple[int, int]) -> list[dict]:
        return [
            {
                "customer_key": customer,
                "transaction_date": date(2024, 1, day),
                "amount_usd": f"{amount}e-2",
            }
            for day, (count, cents) in enumerate(daily_totals, start=1)
            for amount in [cents // count] * (count - 1)
            + [cents // count + cents % count]
        ]

    rows = make_daily_txns(1, (5, 567_022), (4, 3_117_071), (16, 21_346_462))
    for customer, extra_cents in ((2, 0), (3, 1)):
        rows += make_daily_txns(
            customer,
            (5, 567_022 * 700_001),
            (4, 3_117_071 * 700_001),
            (16, 21_346_462 * 700_001 + extra_cents),
        )
    rows += (
        make_daily_txns(4, (3, 300), (3, 900))
        + make_daily_txns(5, (3, 300), (3, 899))
        + make_daily_txns(6, (2, 2), (3, 900))
    )
    rows += make_daily_txns(7, (3, 0), (3, 900))
    source = make_source(fact_transactions=rows)
    actual = run_job_as_text(
        spark, "takeover_onset", source, "customer_key", "onset_date", "late_txn"
    )
    assert actual == [
        "1 2024-01-02 20",
        "2 2024-01-02 20",
        "3 2024-01-03 16",
        "4 2024-01-02 3",
    ]


def test_fraud_lift_and_significance_by_kyc_status(spark, make_source):
    statuses = ["Expired"] * 4 + ["Verified"] * 4
    source = make_source(
        dim_customer=table(
            "customer_key kyc_status", *enumerate(statuses), (9, "Expired")
        ),
        fact_transactions=table(
            "customer_key is_flagged", *enumerate([1, 1, 1, 0, 1, 0, 0, None])
        ),
    )
    assert run_job_as_text(spark, "kyc_fraud_lift", source) == [
        "Expired 4 3 75.00 1.50 1.41",
        "Verified 4 1 25.00 0.50 -1.41",
    ]


def test_freeze_starts_day_after_rule_is_first_met(spark, make_source):
    rows = []
    for day, count, flag in ((1, 9, 1), (2, 1, 1), (2, 1, 0), (3, 2, 1), (4, 3, 0)):
        base = {"customer_key": 1, "account_key": 1, "amount_usd": "5000"}
        rows += make_payments(
            count, **base, transaction_date=date(2024, 1, day), is_flagged=flag
        )
    actual = run_job_as_text(
        spark, "freeze_backtest", make_source(fact_transactions=rows)
    )
    assert actual == ["1 1 2024-01-02 50000.00 2 10000.00 3 15000.00"]


def test_correction_moves_exposure_between_months(spark, make_source):
    columns = "transaction_key transaction_date amount_usd is_flagged"
    updates = (2, 0, 1, LATE, "7", 1), (1, 0, 1, LATE, "99", 1), (3, 1, 3, LATE, "4", 1)
    source = make_source(
        fact_transactions=table(
            columns, *[(1, EARLY, "10", 1)] * 2, (2, EARLY, "1", 1), (3, LATE, "4", 1)
        ),
        transaction_updates=table(f"update_id is_deleted {columns}", *updates),
    )
    actual = run_job_as_text(spark, "exposure_restatement", source)
    assert actual == ["2024-04 3 1 21.00 1.00 -20.00", "2024-05 1 1 4.00 7.00 3.00"]


def test_concentration_rounds_row_counts_up_and_splits_ties(spark, ledger):
    assert run_job_as_text(
        spark, "exposure_concentration", ledger, where="top_pct >= 20"
    ) == [
        "100 3 230.00 30.00 100.00",
        "20 1 100.00 100.00 43.48",
        "50 2 200.00 100.00 86.96",
    ]


def test_compromise_points_count_visits_within_thirty_days_strictly_before_onset(
    spark, make_source
):
    lead_times = [0 * TICK, TICK, timedelta(days=30), timedelta(days=30) + TICK]
    visits = [
        (customer, 1, NOON - lead_time, 0, None)
        for customer, lead_time in enumerate(lead_times)
    ]
    onsets = [(customer, 2, NOON, 1, "Skimming") for customer in range(4)]
    rows = table(
        "customer_key merchant_key transaction_datetime is_flagged fraud_type",
        *visits,
        *onsets,
    )
    assert run_job_as_text(
        spark, "compromise_points", make_source(fact_transactions=rows)
    ) == ["Skimming 1 2 4 50.00"]


def test_outlier_limit_keeps_first_sorted_rows_when_dimension_joins_fan_out(
    spark, make_source
):
    source = make_source(
        fact_transactions=make_payments(20, amount_usd="0")
        + make_payments(customer_key=1, merchant_key=1, amount_usd="99"),
        dim_customer=table("customer_key full_name", *[(1, name) for name in "dcba"]),
        dim_merchant=table("merchant_key merchant_name", (1, None), (1, "x")),
    )
    assert run_job_as_text(
        spark, "zscore_outliers", source, "full_name", "merchant_name", limit=3
    ) == ["a -", "a x", "b x"]


def test_late_flags_include_delays_from_zero_to_thirty_days(spark, make_source):
    delays = [
        -TICK,
        0 * TICK,
        timedelta(seconds=18),
        timedelta(days=30),
        timedelta(days=30) + TICK,
    ]
    flags = [(update_id, 1, 1, NOON + delay) for update_id, delay in enumerate(delays)]
    source = make_source(
        fact_transactions=make_payments(
            2, transaction_key=1, transaction_datetime=NOON
        ),
        transaction_updates=table(
            "update_id transaction_key is_flagged received_at", *flags
        ),
    )
    actual = run_job_as_text(
        spark,
        "stream_late_flags",
        source,
        "update_id",
        "delay_hours",
        pace=Pace(batches=1),
    )
    assert actual == ["1 0.00", "2 0.01", "3 720.00"]


def test_sliding_window_includes_start_and_excludes_end(spark, make_source):
    source = make_source(
        fact_transactions=table("transaction_datetime", (NOON,), (NOON - TICK,))
    )
    actual = run_job_as_text(
        spark,
        "stream_channel_windows",
        source,
        "window_start",
        "total_transactions",
        pace=Pace(batches=1),
    )
    expected_counts = {"11:00": 1, "11:15": 2, "11:30": 2, "11:45": 2, "12:00": 1}
    assert actual == [
        f"2024-05-01 {start}:00 {count}" for start, count in expected_counts.items()
    ]
