"""Consumers depend on the names, order and types of every job's columns, which ``output_types.txt`` pins."""

from pathlib import Path

from riskloom.plans.catalog import JOBS
from riskloom.session import run_concurrently


def test_job_schemas_match_snapshot_on_empty_input(spark, empty):
    def format_schema(name: str) -> str:
        return f"{name}: " + ", ".join(
            " ".join(column) for column in JOBS[name](spark, empty).dtypes
        )

    expected = (
        Path(__file__)
        .with_name("output_types.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert run_concurrently(spark, format_schema, sorted(JOBS)) == expected
