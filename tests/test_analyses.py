"""Tests for each rule's boundary cases, using hand-computed results, and for the sort order of reports."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from riskloom import policy
from riskloom.analyses import (
    accounts,
    anomalies,
    baseline,
    executive,
    exposure,
    profiling,
    segments,
    velocity,
)
from riskloom.plans.catalog import JOBS
from tests.builders import EARLY, LATE, make_payments
from tests.comparison import records, values

CALENDAR = [
    {"date_key": key, "year_number": year, "month_number": month, "month_name": name}
    for key, (year, month, name) in enumerate(
        [(2023, 9, "September"), (2024, 1, "January"), (2024, 9, "September")]
    )
]


def make_spaced_transactions(
    customer_key: int | None, gaps: list[float], **columns
) -> list[dict]:
    """Build one customer's transactions with the given gaps in seconds, starting at 22:30 so they can span midnight."""
    start = datetime(2024, 3, 9, 22, 30)
    timestamps = [
        start + timedelta(seconds=sum(gaps[:i])) for i in range(len(gaps) + 1)
    ]
    return [
        {"customer_key": customer_key, "transaction_datetime": timestamp, **columns}
        for timestamp in timestamps
    ]


def test_kyc_distribution_counts_inactive_customer_once_and_drops_unmatched_transactions(
    spark, make_source
):
    source = make_source(
        dim_customer=[
            {"customer_key": 1, "kyc_status": "Verified"},
            {"customer_key": 2, "kyc_status": "Expired"},
        ],
        fact_transactions=make_payments(3, customer_key=1, amount_usd="2")
        + make_payments(customer_key=9, amount_usd="100"),
    )
    statuses = values(
        baseline.kyc_distribution(spark, source),
        "kyc_status",
        "total_transactions",
        "volume_pct",
    )
    assert statuses == [("Expired", 1, None), ("Verified", 3, 100)]


def test_months_are_sorted_chronologically_and_growth_from_zero_is_null(
    spark, make_source
):
    amounts = {0: "0", 1: "10", 2: "25", None: "5"}
    rows = [
        {"date_key": key, "amount_usd": amount, "is_flagged": 1}
        for key, amount in amounts.items()
    ]
    source = make_source(dim_date=CALENDAR, fact_transactions=rows)

    expected_growth = [
        ("September", None),
        ("January", None),
        ("September", 150),
        (None, -80),
    ]
    assert (
        values(baseline.monthly_trend(spark, source), "month_name", "mom_change_pct")
        == expected_growth
    )
    assert (
        values(
            exposure.monthly_fraud_exposure(spark, source),
            "month_name",
            "mom_change_pct",
        )
        == expected_growth
    )
    september_df = baseline.country_monthly_trend(spark, source).filter(
        "month_number = 9"
    )
    assert values(september_df, "total_transactions", "prevs_month_volume") == [(2, 10)]


def test_rapid_transaction_gaps_are_rounded_before_threshold_check(spark, make_source):
    rows = (
        make_spaced_transactions(1, [3600.299] * 5, amount_usd="10")
        + make_spaced_transactions(2, [3600.3] * 5)
        + make_spaced_transactions(None, [0] * 6)
    )
    source = make_source(fact_transactions=rows)

    columns = (
        "customer_key",
        "total_transactions",
        "avg_transaction_gap",
        "avg_amount_usd",
    )
    assert values(velocity.rapid_transactions(spark, source), *columns) == [
        (None, 6, 0, None),
        (1, 5, 60, 20),
    ]
    assert values(
        velocity.rapid_bursts(spark, source), "customer_key", "transactions"
    ) == [(1, 6)]


def test_max_gap_can_exceed_time_bucket_size(spark, make_source):
    source = make_source(
        fact_transactions=make_spaced_transactions(1, [86_400, 86_401, 50_000])
    )
    pairs = velocity.rapid_transactions(
        spark, source, max_gap_minutes=24 * 60, min_pairs=1
    )
    assert values(pairs, "total_transactions") == [2]


def test_peak_velocity_window_has_inclusive_bounds(spark, make_source):
    source = make_source(
        fact_transactions=make_spaced_transactions(1, [900] * 9)
        + make_spaced_transactions(2, [900, 900, 900, 900.000_001])
    )
    windows = values(
        velocity.velocity_windows(spark, source),
        "customer_key",
        "window_start",
        "transactions",
    )
    assert windows == [(1, datetime(2024, 3, 9, 22, 30), 5)]


def test_time_windows_use_whole_hour_boundaries(spark, make_source):
    rows = [
        {"transaction_hour": hour, "is_off_hours": 1}
        for hour in (0, 1, 4, 5, 7, 8, 12, 18, 19, None)
    ]
    windows = anomalies.time_window_activity(spark, make_source(fact_transactions=rows))
    counts = dict(values(windows, "time_window", "total_transactions"))
    assert counts == {
        policy.OFF_HOURS_LABEL: 2,
        policy.BUSINESS_HOURS_LABEL: 3,
        policy.OTHER_HOURS_LABEL: 5,
    }


def test_rounded_zscore_ties_are_broken_by_id_not_amount(spark, make_source):
    outliers = [
        {"transaction_id": txn_id, "amount_usd": amount}
        for txn_id, amount in [("b", "9000.01"), ("a", "9000")]
    ]
    source = make_source(fact_transactions=make_payments(50, amount_usd="1") + outliers)
    assert values(
        anomalies.zscore_outliers(spark, source, limit=1), "transaction_id"
    ) == ["a"]


def test_equal_amounts_have_no_outliers(spark, make_source):
    assert (
        records(
            anomalies.zscore_outliers(
                spark, make_source(fact_transactions=make_payments(20, amount_usd="7"))
            )
        )
        == []
    )


def test_rolling_average_only_counts_days_with_transactions(spark, make_source):
    daily_amounts = {
        date(2024, 1, 1): "10",
        date(2024, 3, 1): "30",
        date(2024, 6, 1): "80",
    }
    source = make_source(
        fact_transactions=[
            {"transaction_date": d, "amount_usd": a} for d, a in daily_amounts.items()
        ]
    )
    spikes = values(
        anomalies.daily_spikes(spark, source), "rolling_7days_avg", "spike_flag"
    )
    assert spikes == [(40, "Spike Detected"), (20, "Elevated"), (10, "Normal")]


def test_takeover_flag_uses_unrounded_multiplier_and_absolute_shift(spark, make_source):
    rows = []
    for customer, late_amount in {1: "500", 2: "499.99"}.items():
        rows += make_payments(
            3,
            customer_key=customer,
            transaction_date=EARLY,
            transaction_hour=2,
            amount_usd="100",
        )
        rows += make_payments(
            2, customer_key=customer, transaction_date=LATE, amount_usd=late_amount
        )
        rows += make_payments(customer_key=customer, amount_usd=late_amount)
    shifts = profiling.behaviour_shift(spark, make_source(fact_transactions=rows))
    assert values(shifts, "spend_multiplier", "off_hours_shift", "risk_flag") == [
        (5, -100, "HIGH RISK - Likely Takeover"),
        (5, -100, "MEDUIM RISK - Investigate"),
    ]


def test_merchant_rates_are_truncated_and_tied_ranks_leave_gaps(spark, make_source):
    flags = {1: [1, 1], 2: [1, 1, 0], 3: [0], 4: [None]}
    source = make_source(
        dim_merchant=[{"merchant_key": key} for key in flags],
        fact_transactions=[
            {"merchant_key": k, "is_flagged": f, "is_off_hours": f}
            for k in flags
            for f in flags[k]
        ],
    )
    merchants = segments.merchant_risk(spark, source)
    ranks = values(
        merchants, "merchant_key", "risk_rank", "flagged_rate_pct", "off_hours_pct"
    )
    assert ranks == [(4, 1, None, None), (1, 2, 100, 100), (2, 2, 0, 66), (3, 4, 0, 0)]


def test_account_actions_at_threshold_boundaries(spark, make_source):
    cases = {
        "a": (14, 6, "50000"),
        "b": (14, 6, "49999.99"),
        "c": (10, 90, "25000"),
        "d": (12, 28, "2"),
    }
    cases |= {
        "e": (10, 24, "1"),
        "too few": (9, 0, "90000"),
        "listed twice": (5, 95, "0"),
    }
    fact_rows, account_rows = [], []
    for key, (account_id, (n_flagged, n_unflagged, amount)) in enumerate(cases.items()):
        account_rows += [{"account_key": key, "account_id": account_id}] * (
            2 if account_id == "listed twice" else 1
        )
        fact_rows += make_payments(account_key=key, is_flagged=1, amount_usd=amount)
        fact_rows += make_payments(
            n_flagged - 1, account_key=key, is_flagged=1
        ) + make_payments(n_unflagged, account_key=key, is_flagged=0)
    actions = accounts.account_actions(
        spark, make_source(fact_transactions=fact_rows, dim_account=account_rows)
    )
    assert values(actions, "account_id", "recommended_actions") == [
        ("a", "FREEZE IMMEDIATELY"),
        ("b", "ESCALATE TO COMPLIANCE"),
        ("c", "ESCALATE TO COMPLIANCE"),
        ("d", "ENHANCED MONITORING"),
        ("e", "FLAG FOR REVIEW"),
        ("listed twice", "FLAG FOR REVIEW"),
    ]


def test_dashboard_metric_formatting_and_order(spark, make_source):
    rows = make_payments(
        account_key=1,
        is_flagged=1,
        amount_usd="51234.50",
        channel="Web",
        fraud_type="Takeover",
    )
    rows += make_payments(199, account_key=2, is_flagged=0)
    assert values(
        executive.executive_dashboard(spark, make_source(fact_transactions=rows)),
        "metric",
        "value",
    ) == [
        ("TOTAL TRANSACTIONS REVIWED", "200"),
        ("TOTAL FRAUD EXPOSURE (USD)", "$51,235"),
        ("FRAUD RATE (%)", "0.50%"),
        ("HIGHEST RISK CHANNEL", "Web"),
        ("HIGHEST RISK FRAUD TYPE", "Takeover"),
        ("ACCOUNTS RECOMMEDED FOR FREEZE", "1"),
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("channel_share", "total_volume"),
        ("kyc_distribution", "total_volume"),
        ("rapid_transactions", "total_transactions"),
        ("zscore_outliers", "z_score"),
        ("daily_spikes", "spike_ratio"),
        ("behaviour_shift", "spend_multiplier"),
        ("high_risk_foreign", "foreign_volume_usd"),
        ("merchant_risk", "flagged_count"),
        ("shell_merchant_flows", "total_volume"),
        ("channel_risk", "flagged_volume"),
        ("country_risk", "flagged_pct"),
        ("customer_watchlist", "total_risk_score"),
        ("fraud_type_impact", "total_volume_flagged"),
        ("account_actions", "flagged_amount"),
    ],
)
def test_rows_are_sorted_descending_with_nulls_first(spark, awkward, name, column):
    actual = values(JOBS[name](spark, awkward), column)
    assert len(actual) > 1
    assert actual == sorted(
        actual,
        key=lambda value: Decimal("Infinity") if value is None else value,
        reverse=True,
    )
