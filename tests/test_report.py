"""End-to-end tests for the report pipelines and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.analyses.totals import SEGMENTS, segment_totals
from riskloom.operators.rows import union_by_name
from riskloom.plans import report
from riskloom.plans.catalog import JOBS
from riskloom.plans.statements import load_statement
from riskloom.sources.storage import shared_folder
from riskloom.sources.warehouse import Warehouse
from tests.builders import arrow_table, read_rows
from tests.comparison import assert_same_rows, records, run_sql, values


def assert_no_working_tables(spark) -> None:
    assert not any(
        spark.catalog.tableExists(view)
        for view in (report.WATCHLIST_VIEW, report.SUMMARY_VIEW)
    )
    assert not list(Path(shared_folder(spark)).glob("riskloom-work-*"))


def test_rerun_after_failure_writes_all_22_results_once(
    spark, awkward, tmp_path, monkeypatch
):
    original_write = report.replace_table

    def failing_write(df, folder, table):
        if table != "channel_share":
            raise RuntimeError("stopped on purpose")
        return original_write(df, folder, table)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(report, "replace_table", failing_write)
        report.fraud_report_run(spark, awkward, tmp_path)
    assert_no_working_tables(spark)

    spark.range(1).createTempView(report.WATCHLIST_VIEW)
    manifest = records(report.fraud_report_run(spark, awkward, tmp_path))
    assert [
        values(manifest, "deliverable").count(number) for number in range(1, 7)
    ] == [5, 4, 2, 4, 2, 5]
    for analysis, row_count in values(manifest, "analysis", "row_count"):
        expected = run_sql(load_statement(analysis), awkward)
        assert row_count == expected.num_rows
        assert_same_rows(read_rows(tmp_path, analysis), expected)
    assert_no_working_tables(spark)


def test_maintained_report_upserts_before_deduplication_and_resumes(
    spark, make_source, tmp_path, monkeypatch
):
    def make_payment(key: int, transaction_id: str, amount: str) -> dict:
        return {
            "transaction_key": key,
            "transaction_id": transaction_id,
            "amount_usd": amount,
            "is_flagged": 1,
        }

    def simulate_failure(*_args):
        raise RuntimeError("stopped on purpose")

    loaded = [
        make_payment(1, "A", "1"),
        make_payment(2, "A", "2"),
        make_payment(3, "B", "4"),
        *[make_payment(4, "C", "8")] * 2,
    ]
    source = make_source(
        fact_transactions=loaded,
        transaction_updates=[make_payment(3, "B", "16") | {"update_id": 1}],
    )
    updates = [
        make_payment(3, "B", "32") | {"update_id": 2},
        {"update_id": 3, "transaction_key": 2, "is_deleted": 1},
    ]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(report, "fraud_report_run", simulate_failure)
        report.maintained_report_run(
            spark,
            source,
            tmp_path,
            corrections=make_source(transaction_updates=updates),
        )

    rows = values(
        report.maintained_report_run(spark, source, tmp_path),
        "section",
        "item",
        "value",
    )
    summary = {(section, item): value for section, item, value in rows}
    assert len(rows) == len(summary) == 3 + 22 + 6 + 1
    assert [
        summary["rows", stage] for stage in ("loaded", "corrected", "deduplicated")
    ] == ["5", "4", "3"]
    assert (
        summary["dashboard", "TOTAL FRAUD EXPOSURE (USD)"],
        summary["tiers", "LOW"],
    ) == ("$41", "1")
    row_counts = {
        item: int(value) for section, item, value in rows if section == "report"
    }
    assert row_counts == {
        analysis: len(read_rows(tmp_path / "report", analysis))
        for analysis in row_counts
    }
    pre_dedup_summary_df = JOBS["fraud_summary"](
        spark, [tmp_path / "corrected", source]
    )
    assert values(pre_dedup_summary_df, "flagged_volume") == [49]
    assert_no_working_tables(spark)


def test_combined_segment_totals_shuffle_each_transaction_once(
    spark, make_source, tasks_of, full_probe
):
    uniform = [
        {"customer_key": key % 2_900, "channel": "AB"[key % 3 % 2], "amount_usd": "1"}
        for key in range(3_000)
    ]
    skewed = [
        {"customer_key": key, "channel": "A", "is_flagged": 1} for key in (-1, None)
    ] * 2_000
    warehouse = Warehouse(spark, make_source(fact_transactions=uniform + skewed))
    actual = []
    totals_df = segment_totals(warehouse, *SEGMENTS)
    tasks = tasks_of(lambda: actual.extend(records(totals_df)))
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < 1.1 * len(uniform)
    per_segment_df = union_by_name(
        segment_totals(warehouse, segment) for segment in SEGMENTS
    )
    assert_same_rows(actual, per_segment_df.select(totals_df.columns))


def test_csv_to_report_matches_sql_on_loaded_tables(spark, sample, tmp_path):
    metrics_df = report.csv_to_report(spark, sample, tmp_path)
    tiers = f"SELECT 'CUSTOMERS IN TIER ' || risk_tier, customer_count::VARCHAR FROM ({load_statement('tier_summary')})"
    loaded = tmp_path / "warehouse"
    assert_same_rows(
        metrics_df,
        run_sql(
            f"FROM ({load_statement('executive_dashboard')}) UNION ALL {tiers}", loaded
        ),
    )
    assert_same_rows(
        read_rows(tmp_path, "customer_watchlist"),
        run_sql(load_statement("customer_watchlist"), loaded),
    )
    assert_no_working_tables(spark)


def test_cli_lists_every_job(capsys):
    cli.main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_cli_describes_job_and_options(capsys):
    cli.main(["describe", "behaviour_shift"])
    assert "--set cutoff=2024-05-01" in capsys.readouterr().out


def test_cli_runs_sql_against_warehouse(spark, awkward, capsys):
    cli.main(
        [
            "sql",
            "SELECT count(*) || ' rows' FROM fact_transactions",
            "--source",
            str(awkward),
        ]
    )
    assert (
        f"{len(read_rows(awkward, 'fact_transactions'))} rows"
        in capsys.readouterr().out
    )


def test_cli_loads_and_analyses_csv_files(spark, tmp_path, capsys):
    exports, warehouse, results = (
        str(tmp_path / name) for name in ("exports", "warehouse", "results")
    )
    Path(exports).mkdir()
    lines = [f",,7,,,,,2024-01-01 10:0{minute}:00,,,,,1.25,,,,," for minute in range(3)]
    Path(exports, "fact_transactions.csv").write_text("\n".join(["header", *lines]))

    cli.main(
        [
            "run",
            "load_transactions",
            "--csv",
            "--source",
            exports,
            "--output",
            warehouse,
        ]
    )
    cli.main(
        [
            "run",
            "velocity_windows",
            "--source",
            warehouse,
            "--output",
            results,
            "--set",
            "min_transactions=3",
        ]
    )
    assert values(
        read_rows(results, "velocity_windows"), "customer_key", "total_volume"
    ) == [(7, 3.75)]
    assert "3.75" in capsys.readouterr().out


def test_cli_runs_load_upsert_dedup_and_report_end_to_end(spark, tmp_path):
    exports = tmp_path / "exports"
    feed = tmp_path / "feed"
    exports.mkdir()
    feed.mkdir()
    lines = [
        f"{key},T{key},7,,,,,,,,,,{amount},,0,,,"
        for key, amount in [(1, 10), (1, 10), (2, 20), (3, 40)]
    ]
    (exports / "fact_transactions.csv").write_text("\n".join(["header", *lines]))
    flagged = {
        "update_id": 1,
        "transaction_key": 2,
        "transaction_id": "T2",
        "amount_usd": "25",
        "is_flagged": 1,
    }
    updates = [flagged, {"update_id": 2, "transaction_key": 3, "is_deleted": 1}]
    pq.write_table(
        arrow_table("transaction_updates", updates),
        feed / "transaction_updates.parquet",
    )
    existing_paths = set(Path(shared_folder(spark)).iterdir())

    def run_job(
        job: str, output: str, *sources: str, options: tuple[str, ...] = ()
    ) -> None:
        source_args = [f"--source={tmp_path / source}" for source in sources]
        cli.main(["run", job, f"--output={tmp_path / output}", *source_args, *options])

    run_job("warehouse_reload", "warehouse", "exports", options=("--csv",))
    run_job("transactions_upsert", "corrected", "feed", "warehouse")
    run_job("transactions_dedup", "clean", "corrected")
    run_job("fraud_report_run", "report", "clean", "warehouse")
    run_job(
        "tier_summary",
        "tiers",
        "feed",
        options=(f"--set=watchlist={tmp_path / 'report'}",),
    )
    summary = read_rows(tmp_path / "report", "fraud_summary")
    assert values(summary, "total_transaction", "total_volume", "flagged_volume") == [
        (2, 35, 25)
    ]
    assert values(
        read_rows(tmp_path / "tiers", "tier_summary"), "risk_tier", "customer_count"
    ) == [("LOW", 2)]
    assert set(Path(shared_folder(spark)).iterdir()) == existing_paths


@pytest.mark.parametrize(
    ("option", "message"),
    [("top=5", "options are: z_limit, limit"), ("z_limit=x", "not a valid")],
)
def test_cli_reports_invalid_option(capsys, option, message):
    with pytest.raises(SystemExit):
        cli.main(["run", "zscore_outliers", "--source", "anywhere", "--set", option])
    assert message in capsys.readouterr().err
