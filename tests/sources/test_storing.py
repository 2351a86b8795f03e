"""Tests for workspaces, batch tables and scratch storage."""

import math
from pathlib import Path
from unittest.mock import Mock

import pytest

from fitloom.operators.upsert import open_totals_table
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.files import SharedPath
from fitloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from fitloom.sources.workspace import Workspace
from tests.support import rows, stopped_at


def test_interrupted_write_keeps_previous_version_current(spark, workspace):
    workspace.write("numbers", spark.range(2))
    with stopped_at("numbers", version=2):
        workspace.write("numbers", spark.range(5))
    assert rows(workspace.read("numbers")) == [(0,), (1,)]

    workspace.write("numbers", spark.range(3))
    assert rows(workspace.read("numbers")) == [(0,), (1,), (2,)]


def test_write_preserves_existing_files(spark, workspace, out_dir):
    first_version_df = workspace.write("numbers", spark.range(1))
    Path(out_dir, "numbers", "notes.txt").write_text("keep me")

    workspace.write("numbers", spark.range(5))

    assert (
        rows(first_version_df) == [(0,)]
        and Path(out_dir, "numbers", "notes.txt").read_text() == "keep me"
    )


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    workspace.write(
        "none", spark.range(0).selectExpr("id", "true AS flag"), partition_by=["flag"]
    )

    assert workspace.read("none").dtypes == [("id", "bigint"), ("flag", "boolean")]


def test_missing_output_error_includes_output_name(workspace):
    with pytest.raises(FileNotFoundError, match="'factors'"):
        workspace.read("factors")


def test_step_reruns_only_when_inputs_change(workspace):
    step = Mock(side_effect=["first", "second"])

    results = [
        workspace.resume("step", inputs, step)
        for inputs in [(1, 0.1), (1, 0.1), (1, 0.2)]
    ]

    assert results == ["first", "first", "second"]


def test_batch_writes_are_idempotent_and_compacted(spark, workspace):
    totals = open_totals_table(workspace, "totals", "key", n="sum")
    for batch_id in [*range(18), 3, 17]:
        totals.add(
            batch_id,
            spark.range(1, numPartitions=1).selectExpr(
                f"{batch_id % 2} AS key", "1L AS n"
            ),
        )

    assert rows(totals.read()) == [(0, 9), (1, 9)]
    assert len({Path(file).parent for file in totals.read().inputFiles()}) <= math.log(
        18, 1.5
    )
    assert rows(totals.read(lambda df: df.filter("key = 1"))) == [(1, 9)]


def test_small_batches_do_not_rewrite_large_part(spark, workspace):
    totals = open_totals_table(workspace, "totals", "key", n="sum")
    totals.add(0, spark.range(50_000).selectExpr("id AS key", "1L AS n"))
    initial_files = set(totals.read().inputFiles())

    for batch_id in range(1, 6):
        totals.add(batch_id, spark.range(1).selectExpr("id AS key", "1L AS n"))

    assert initial_files < set(totals.read().inputFiles())
    assert rows(totals.read().filter("n > 1")) == [(0, 6)]


def test_append_only_table_keeps_duplicate_rows_across_batches(spark, workspace):
    log_table = BatchTable(workspace, "log")
    for batch_id in (0, 1, 0):
        log_table.add(batch_id, spark.range(1))

    assert rows(log_table.read()) == [(0,), (0,)]


def test_scratch_tables_and_default_workspaces_use_shared_folder(spark):
    stored_dfs = materialize(spark.range(3)), Workspace(spark).write(
        "numbers", spark.range(3)
    )

    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_folder in file for df in stored_dfs for file in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark) as retain:
        inner_df = materialize(outer_df.union(outer_df))
        retained_df = retain(inner_df)

    assert not any(SharedPath(spark, file).exists() for file in inner_df.inputFiles())
    assert (outer_df.count(), retained_df.count()) == (1, 2)
    with pytest.raises(PermissionError):
        SharedPath(spark, str(tmp_path)).remove_temporary_folder()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
