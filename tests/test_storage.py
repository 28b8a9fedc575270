"""Tests for intermediate table storage, overwrite protection and session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.etl.curated import transactions_dedup
from riskloom.operators.joins import look_up
from riskloom.session import fixed_partitions, run_concurrently, session_settings
from riskloom.sources.storage import Workspace, materialize, shared_folder


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(3))
    existing_paths = set(Path(shared_folder(spark)).iterdir())
    with Workspace(spark) as workspace:
        workspace.keep_as("numbers", external_df)
        assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 3
    assert not spark.catalog.tableExists("numbers")
    assert set(Path(shared_folder(spark)).iterdir()) == existing_paths


def test_lookups_reuse_materialized_tables_and_leak_no_files_in_workspace(
    spark, without_broadcast
):
    stored_df = materialize(spark.range(3))
    existing_paths = set(Path(shared_folder(spark)).iterdir())
    assert (
        look_up(stored_df, id=stored_df.selectExpr("id", "-id AS negative")).count()
        == 3
    )
    with Workspace(spark):
        assert run_concurrently(
            spark, lambda df: look_up(stored_df, id=df).count(), [stored_df.distinct()]
        ) == [3]
    assert set(Path(shared_folder(spark)).iterdir()) == existing_paths


def test_job_rejects_output_path_equal_to_source(spark, awkward):
    with pytest.raises(ValueError, match="must differ"):
        transactions_dedup(spark, awkward, f"file:{awkward}/")


def test_fixed_partitions_are_capped_at_core_count_in_local_mode(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert fixed_partitions(spark) == spark.sparkContext.defaultParallelism


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "5"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None
