"""Tests for point-in-time lookback features against hand-computed values, for regular and hot customer keys."""

from datetime import datetime, timedelta

import pytest

from riskloom.analyses.lookback import ROLLING_TOTAL_COLUMNS, transaction_lookback
from riskloom.operators import skew
from tests.comparison import records, values

START = datetime(2024, 3, 10, 1, 30)
HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)


@pytest.mark.parametrize("hot_from", [100, 5], ids=["ordinary", "hot"])
def test_windows_include_lower_bound_and_exclude_current_timestamp(
    spark, make_source, full_probe, monkeypatch, hot_from
):
    monkeypatch.setattr(skew, "MIN_SIGHTINGS", hot_from)
    timestamps = [
        START,
        START,
        START + HOUR,
        START + HOUR + TICK,
        START + WEEK,
        START + WEEK + TICK,
    ]
    details = [
        ("1", 7, 1),
        ("2", 7, 1),
        (None, 8, 2),
        ("8", None, 404),
        ("16", 8, 2),
        ("32", 7, 3),
    ]
    transactions = [
        {"transaction_key": key, "customer_key": 1, "transaction_datetime": timestamp}
        | dict(zip(("amount_usd", "merchant_key", "location_key"), detail, strict=True))
        for key, (timestamp, detail) in enumerate(zip(timestamps, details, strict=True))
    ]
    locations = [
        {"location_key": key, "country": name}
        for key, name in enumerate(["Aldor", "Brenn", "Aldor"], start=1)
    ]
    source = make_source(fact_transactions=transactions, dim_location=locations)
    rows = records(transaction_lookback(spark, source).orderBy("transaction_key"))
    assert values(rows, *ROLLING_TOTAL_COLUMNS) == [
        (0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0),
        (2, 3, 2, 3, 1, 1),
        (1, 0, 3, 3, 2, 2),
        (0, 0, 4, 11, 2, 2),
        (1, 16, 3, 24, 1, 1),
    ]
    assert values(rows, "previous_at") == [None, None, *timestamps[1:5]]
    assert (
        values(rows, "new_merchant")
        == values(rows, "new_country")
        == [True, True, True, None, False, False]
    )
