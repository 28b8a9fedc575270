"""Tests for approximate aggregations and the clipped baseline against exact reference results."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from riskloom.analyses import sketches
from riskloom.analyses.clipping import clipped_amount_baseline
from tests.builders import read_rows
from tests.comparison import assert_same_rows, records, values


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def group_rows_by_key(source, key) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in read_rows(source, "fact_transactions"):
        groups[key(row)].append(row)
    return groups


def assert_estimates(estimate: int, rows: list[dict], column: str) -> None:
    exact = len({row[column] for row in rows} - {None})
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_portfolio_counts_are_within_tolerance_for_each_period(spark, source):
    periods = group_rows_by_key(
        source,
        lambda row: (
            f"{row['transaction_date']:%Y-%m}" if row["transaction_date"] else "unknown"
        ),
    )
    periods["all"] = read_rows(source, "fact_transactions")
    actual = records(sketches.approx_portfolio_counts(spark, source))
    expected_counts = [(period, len(rows)) for period, rows in periods.items()]
    assert sorted(values(actual, "period", "total_transactions")) == sorted(
        expected_counts
    )
    for row in actual:
        assert_estimates(
            row["approx_transaction_ids"], periods[row["period"]], "transaction_id"
        )
        assert_estimates(
            row["approx_customers"], periods[row["period"]], "customer_key"
        )
        assert_estimates(row["approx_accounts"], periods[row["period"]], "account_key")


def assert_reach(result, source, window_days: int) -> None:
    daily_rows = group_rows_by_key(
        source, lambda row: (row["channel"], row["transaction_date"])
    )
    actual = records(result)
    assert Counter(values(actual, "channel", "transaction_date")) == Counter(
        key for key in daily_rows if key[1]
    )
    for row in actual:
        window_dates = [
            row["transaction_date"] - timedelta(days=offset)
            for offset in range(window_days)
        ]
        rows = [
            txn
            for day in window_dates
            for txn in daily_rows.get((row["channel"], day), [])
        ]
        assert row["total_transactions"] == len(rows)
        assert_estimates(row["approx_customers"], rows, "customer_key")
        flagged = [txn for txn in rows if txn["is_flagged"] == 1]
        assert_estimates(row["approx_flagged_customers"], flagged, "customer_key")


def test_reach_is_within_tolerance_and_sketches_support_other_windows(
    spark, source, tmp_path
):
    assert_reach(sketches.approx_customer_reach(spark, source, tmp_path), source, 30)
    summaries_df = spark.read.parquet(str(tmp_path / "daily_reach_summaries.parquet"))
    assert_reach(sketches.compute_trailing_reach(summaries_df, 7), source, 7)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    groups = group_rows_by_key(
        source,
        lambda row: (
            (row["channel"], row["is_flagged"] == 1)
            if row["amount_usd"] is not None
            else None
        ),
    )
    actual = records(sketches.approx_amount_quantiles(spark, source))
    assert Counter(values(actual, "channel", "flagged")) == Counter(
        groups.keys() - {None}
    )
    for row in actual:
        amounts = sorted(values(groups[row["channel"], row["flagged"]], "amount_usd"))
        tolerance = 0.001 * len(amounts) + 1
        assert row["transactions"] == len(amounts)
        assert row["p50"] <= row["p90"] <= row["p95"] <= row["p99"]
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_hitters_match_keys_meeting_frequency_threshold(spark, source):
    expected = []
    for entity_type in sketches.ENTITY_TYPES:
        counts = Counter(
            values(read_rows(source, "fact_transactions"), f"{entity_type}_key")
        )
        del counts[None]
        total = counts.total()
        heavy_hitters = {
            key: count for key, count in counts.items() if count * 500 >= total
        }
        for key, count in heavy_hitters.items():
            expected.append(
                {
                    "entity_type": entity_type,
                    "entity_key": key,
                    "total_rows": total,
                    "approx_rows": count,
                }
            )
    assert_same_rows(sketches.approx_heavy_hitters(spark, source), expected)


def round_to_cents(number: Decimal) -> Decimal:
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def reference_clipped_baselines(source) -> list[dict]:
    baselines = []
    for channel, rows in group_rows_by_key(source, lambda row: row["channel"]).items():
        retained = amounts = [
            row["amount_usd"] for row in rows if row["amount_usd"] is not None
        ]
        for iteration in range(len(amounts)):
            mean = round_to_cents(statistics.mean(retained))
            stddev = (
                round_to_cents(statistics.stdev(retained))
                if len(retained) > 1
                else None
            )
            inliers = [
                amount
                for amount in retained
                if not stddev or round_to_cents((amount - mean) / stddev) <= 3
            ]
            if len(inliers) == len(retained):
                baselines.append(
                    {
                        "channel": channel,
                        "rounds": iteration,
                        "kept_transactions": len(retained),
                    }
                    | {
                        "removed_transactions": len(amounts) - len(retained),
                        "avg_amount": mean,
                    }
                    | {"std_dev_amount": stddev, "max_kept_amount": max(retained)}
                )
                break
            retained = inliers
    return baselines


def test_clipping_matches_iterative_outlier_removal(spark, source):
    assert_same_rows(
        clipped_amount_baseline(spark, source), reference_clipped_baselines(source)
    )


def test_clipping_handles_long_tails_and_degenerate_channels(spark, make_source):
    channels = {
        "tail": [*range(40), *[5**power for power in range(3, 9)], "9999999999.99"],
        "low": [*[1] * 30, 2, -100_000],
        "flat": [7] * 12,
        "half a cent": [0, 0, 0, "0.01"],
        None: [3],
        "blank": [None],
    }
    rows = [
        {"channel": channel, "amount_usd": amount}
        for channel, amounts in channels.items()
        for amount in amounts
    ]
    source = make_source(fact_transactions=rows)
    expected = reference_clipped_baselines(source)
    assert max(values(expected, "rounds")) == 7
    assert_same_rows(clipped_amount_baseline(spark, source), expected)
