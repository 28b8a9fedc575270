"""Tests that captures are classified by the list entries valid at fetch time. All sites and lists are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from riskloom.llm.url_filter import ACTIONS, classify_captures, build_validity_intervals
from riskloom.operators.rows import literal_rows
from tests.comparison import records, values
from tests.llm import samples

ENTRY_COLUMNS = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_COLUMNS = "url string, fetched_at timestamp_ntz"
ONE_MICROSECOND = timedelta(microseconds=1)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month, 2, 30)


def run_url_filter(spark, captures: list[tuple], entries: list[tuple]) -> list[dict]:
    captures_df = samples.with_clashing_columns(
        literal_rows(spark, captures, CAPTURE_COLUMNS)
    )
    return records(
        classify_captures(captures_df, literal_rows(spark, entries, ENTRY_COLUMNS))
    )


def test_entry_is_valid_until_superseded_or_expired(spark):
    entries = [
        ("spam", "HTTP://Bad.test./", "block", day(1), None),
        ("spam", "bad.test", "remove", day(5), None),
        ("spam", "bad.test", "allow", day(10), None),
        ("spam", "bad.test", "block", day(10), day(11)),
        ("spam", "bad.test", "block", day(10), day(12)),
        ("spam", "bad.test", "allow", day(20), None),
        ("spam", "bad.test", "allow", day(20), None),
        (None, "bad.test", "block", day(3), None),
        ("spam", "stillborn.test", "block", day(3), day(3)),
        ("spam", None, "block", day(1), None),
        ("spam", "undated.test", "block", None, None),
        ("spam", "bad.test", "frobnicate", day(2), None),
        ("spam", "bad.test", None, day(2), None),
    ]
    assert sorted(
        samples.row_multiset(
            build_validity_intervals(literal_rows(spark, entries, ENTRY_COLUMNS))
        ).elements()
    ) == [
        ("", "bad.test", "block", day(3), None),
        ("spam", "bad.test", "allow", day(20), None),
        ("spam", "bad.test", "block", day(1), day(5)),
        ("spam", "bad.test", "block", day(10), day(12)),
    ]


def test_time_host_and_path_boundaries(spark):
    entries = [
        ("spam", "bad.test", "block", day(10), day(12)),
        ("fair", "bad.test/help", "allow", day(1), None),
    ]
    expected = {
        ("https://bad.test/", day(10) - ONE_MICROSECOND): False,
        ("https://bad.test/", day(10)): True,
        ("https://bad.test/", day(12) - ONE_MICROSECOND): True,
        ("https://bad.test/", day(12)): False,
        ("ftp://good.test@WWW.Bad.Test.:8080?q=/help", day(11)): True,
        ("bad.test/helper", day(11)): True,
        ("https://bad.test/" + "deep/" * 50_000, day(11)): True,
        ("https://m.bad.test//help/me#top", day(11)): False,
        ("https://notbad.test/", day(11)): False,
        ("https://bad.test.example/", day(11)): False,
        ("https://[::1]/bad.test", day(11)): False,
        ("https://bad.test/", None): False,
        ("", day(11)): False,
        (None, day(11)): False,
        (None, None): False,
    }
    result = run_url_filter(spark, [*expected] * 2, entries)
    actual = samples.row_multiset(result, "url", "fetched_at", "blocked")
    assert actual == {(*capture, blocked): 2 for capture, blocked in expected.items()}
    samples.assert_clashing_columns_survive(result)


def reference_verdict(entries: list[tuple], url: str, fetched_at: datetime) -> tuple:
    host, _, path = url.removeprefix("https://").partition("/")
    latest_entries = {
        entry[:2]: entry
        for entry in sorted(entries, key=lambda entry: entry[3])
        if entry[3] <= fetched_at
    }
    matches = []
    for name, pattern, action, listed_at, expires_at in latest_entries.values():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not prefix or f"{path}/".startswith(f"{prefix}/")
        )
        if (
            is_match
            and action != "remove"
            and fetched_at < (expires_at or datetime.max)
        ):
            matches.append(
                (len(domain), len(prefix), action == "block", name, pattern, listed_at)
            )
    return (
        url,
        fetched_at,
        len(matches),
        *max(matches, default=(0, 0, False, None, None, None))[2:],
    )


def test_verdicts_match_reference_with_skewed_hosts(spark, without_broadcast):
    rng = random.Random(0)
    hosts = ["a.test"] * 3 + ["x.a.test", "y.x.a.test", "b.test", "test"]
    paths = ["", "/p", "/p/q", "/r"]
    timestamps = [day(9) + timedelta(minutes=7 * step) for step in range(600)]
    entries = [
        (
            rng.choice("kl"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            listed_at,
            expires_at,
        )
        for listed_at in rng.sample(timestamps, 300)
        for expires_at in [rng.choice([None, listed_at + timedelta(minutes=70)])]
    ]
    captures = [
        (f"https://{rng.choice(hosts)}{rng.choice(paths)}", rng.choice(timestamps))
        for _ in range(1_000)
    ]
    captures += captures[:1] * 500
    columns = (
        "url",
        "fetched_at",
        "active_entries",
        "blocked",
        "list_name",
        "pattern",
        "valid_from",
    )
    expected = Counter(reference_verdict(entries, *capture) for capture in captures)
    assert (
        Counter(values(run_url_filter(spark, captures, entries), *columns)) == expected
    )


def test_empty_lists_block_nothing_and_empty_input_returns_no_rows(spark):
    assert values(
        run_url_filter(spark, [("https://a.test", day(1))], []),
        "blocked",
        "active_entries",
    ) == [(False, 0)]
    assert run_url_filter(spark, [], [("spam", "a.test", "block", day(1), None)]) == []
