"""Test the physical plan properties that jobs rely on to scale."""

import inspect
import re

import pytest

from riskloom.plans.catalog import JOBS, get_topic_jobs

PLANNED_TOPICS = (
    "Baseline and audits",
    "Anomalies and velocity",
    "Customers, merchants, channels and countries",
    "Risk score",
    "Exposure and actions",
)
READ_ONLY_JOBS = [
    name
    for topic in PLANNED_TOPICS
    for name, job in get_topic_jobs(topic).items()
    if "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


def fact_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "fact_transactions.parquet" in node
    ]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_large_table_plan_has_no_cross_joins_python_udfs_or_unused_columns(
    plan_of, without_broadcast, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not any("currency" in scan for scan in fact_scans(plan))


@pytest.mark.parametrize(
    "name", ["tier_summary", "behaviour_shift", "account_actions", "rapid_transactions"]
)
def test_fact_table_is_scanned_once(plan_of, name):
    assert len(fact_scans(plan_of(name))) == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("fraud_type_impact", "EqualTo(is_flagged,1)"),
        ("monthly_fraud_exposure", "EqualTo(is_flagged,1)"),
        ("zscore_outliers", "GreaterThanOrEqual(amount_usd,"),
    ],
)
def test_predicate_is_pushed_down_to_scan(plan_of, name, pushed):
    (scan,) = fact_scans(plan_of(name))
    assert pushed in scan


@pytest.mark.parametrize(
    "name",
    [
        "rapid_transactions",
        "velocity_windows",
        "country_hops",
        "rule_overlap",
        "customer_amount_outliers",
    ],
)
def test_time_ordered_windows_are_partitioned_by_slice(plan_of, full_probe, name):
    partition_specs = re.findall(r"windowspecdefinition\((.*?)\bmicros#", plan_of(name))
    assert partition_specs and all("slice#" in spec for spec in partition_specs)


def test_small_dimensions_are_broadcast(plan_of):
    assert "SortMergeJoin" not in plan_of("tier_summary")
