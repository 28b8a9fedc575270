"""Boundary tests for the alert rule mining thresholds."""

from riskloom.analyses.rule_mining import fraud_rule_mining
from tests.builders import make_payments
from tests.comparison import values


def make_payment_group(
    num_flagged: int,
    num_unflagged: int,
    channel: str | None,
    txn_type: str | None = None,
) -> list[dict]:
    attrs = {"channel": channel, "transaction_type": txn_type}
    return make_payments(
        num_flagged, is_flagged=1, amount_usd="1.50", **attrs
    ) + make_payments(num_unflagged, is_flagged=0, **attrs)


def test_returns_only_minimal_rules_meeting_support_and_confidence(spark, make_source):
    transactions = [
        *make_payment_group(10, 0, "just enough", "adds nothing"),
        *make_payment_group(0, 50, None, "adds nothing"),
        *make_payment_group(9, 0, "too few"),
        *make_payment_group(14, 6, "just often enough"),
        *make_payment_group(139, 60, "too seldom"),
        *make_payment_group(12, 0, "only together", "Wire"),
        *make_payment_group(0, 30, "only together", "Purchase"),
        *make_payment_group(0, 30, None, "Wire"),
        *make_payment_group(40, 0, None),
    ]
    rules_df = fraud_rule_mining(spark, make_source(fact_transactions=transactions))
    assert values(
        rules_df,
        "channel",
        "transaction_type",
        "conditions",
        "flagged_pct",
        "flagged_volume",
    ) == [
        ("just often enough", None, 1, 70, 21),
        ("only together", "Wire", 2, 100, 18),
        ("just enough", None, 1, 100, 15),
    ]


def test_rule_requires_minimum_relative_support_and_at_least_one_condition(
    spark, make_source
):
    transactions = (
        make_payment_group(11, 0, "enough")
        + make_payment_group(10, 0, "too rare")
        + make_payment_group(9_980, 0, None)
    )
    rules_df = fraud_rule_mining(spark, make_source(fact_transactions=transactions))
    assert values(rules_df, "channel") == ["enough"]
