"""Tests for the compliance pack, which is built from the stored watchlist and fraud summary tables."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom import policy
from riskloom.plans.compliance import compliance_pack_run
from riskloom.plans.statements import load_statement
from tests.builders import read_rows
from tests.comparison import assert_same_rows, records, run_sql, values

SUMMED_COLUMNS = {
    "customer_watchlist": ["total_risk_score"],
    "fraud_summary": ["flagged_volume"],
    "tier_summary": ["customer_count"],
    "tier_volume_share": ["total_volume"],
    "freeze_candidates": ["total_risk_score"],
    "freeze_rule_comparison": ["by_dashboard", "by_action_list", "by_tier"],
    "customer_case_files": ["flagged_amount"],
    "score_backtest": ["true_positives"],
}


@pytest.fixture(scope="module")
def pack(spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("pack")
    compliance_pack_run(spark, awkward, output_dir)
    return output_dir


def test_results_and_control_totals_match_standalone_queries(awkward, pack):
    controls = {row["result"]: row for row in read_rows(pack, "control_totals")}
    assert sorted(values(list(controls.values()), "stage")) == [1] * 2 + [2] * 8
    for name, columns in SUMMED_COLUMNS.items():
        expected = records(run_sql(load_statement(name), awkward))
        expected_total = sum(row[column] or 0 for row in expected for column in columns)
        assert (controls[name]["row_count"], controls[name]["control_total"]) == (
            len(expected),
            expected_total,
        ), name
        if name != "customer_case_files":
            assert_same_rows(read_rows(pack, name), expected, where=name)
    dashboard = dict(
        values(
            run_sql(load_statement("executive_dashboard"), awkward), "metric", "value"
        )
    )
    assert (
        dict(values(read_rows(pack, "executive_dashboard"), "metric", "value"))
        == dashboard
    )
    assert controls["executive_dashboard"]["control_total"] == int(
        dashboard[policy.DASHBOARD_METRICS["freezes"]]
    )
    example_counts = values(read_rows(pack, "learned_score_weights"), "examples")
    assert controls["learned_score_weights"]["control_total"] == sum(example_counts) > 0


def test_resuming_from_second_stage_reads_stored_tables(spark, awkward, pack, tmp_path):
    overrides_by_table = {
        "customer_watchlist": {"total_risk_score": 4, "risk_tier": "LOW"},
        "fraud_summary": {"flagged_volume": Decimal("1234.50")},
    }
    for name, overrides in overrides_by_table.items():
        table = pq.read_table(pack / f"{name}.parquet")
        modified_table = pa.Table.from_pylist(
            [row | overrides for row in table.to_pylist()], table.schema
        )
        pq.write_table(modified_table, tmp_path / f"{name}.parquet")
    output_dir = tmp_path / "pack"
    controls = compliance_pack_run(
        spark, awkward, output_dir, stored=tmp_path, first_stage=2
    )
    row_counts = dict(values(controls, "result", "row_count"))
    assert (
        row_counts["freeze_candidates"],
        row_counts["customer_case_files"],
        row_counts["score_backtest"],
    ) == (0, 0, 1)
    assert values(
        read_rows(output_dir, "tier_volume_share"), "risk_tier", "portfolio_pct"
    ) == [("LOW", 100)]
    assert "$1,235" in values(read_rows(output_dir, "executive_dashboard"), "value")


@pytest.mark.parametrize("only", ["customer_watchlist", "fraud_summary"])
def test_second_stage_writes_nothing_without_both_stored_tables(
    spark, awkward, pack, tmp_path, only
):
    pq.write_table(
        pq.read_table(pack / f"{only}.parquet"), tmp_path / f"{only}.parquet"
    )
    with pytest.raises(FileNotFoundError, match="Run stage 1 first"):
        compliance_pack_run(
            spark, awkward, tmp_path / "pack", stored=tmp_path, first_stage=2
        )
    assert not (tmp_path / "pack").exists()
