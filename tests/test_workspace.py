"""Tests for staging intermediate results in the shared directory and for per-job cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from plumeline.concurrency import run_concurrently
from plumeline.workspace import (
    OUTPUT_FOLDER_SETTING,
    Workspace,
    checkpoint_with_metric,
    output_folder,
    shared_folder,
)


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_workspace_uses_shared_directory_and_deletes_only_its_own_files(spark):
    other_df = Workspace(spark).stage(spark.range(3), "other")
    with Workspace(spark) as workspace:
        staged_file = local_path(workspace.stage(spark.range(3), "own").inputFiles()[0])
        assert (
            staged_file.is_relative_to(local_path(shared_folder(spark)))
            and staged_file.exists()
        )
    assert not staged_file.exists()
    assert other_df.count() == 3


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_output_folder_is_configurable_and_warns_on_scratch_fallback(
    spark, configure, events
):
    assert output_folder(spark, None).startswith(shared_folder(spark))
    configure(OUTPUT_FOLDER_SETTING, "hdfs:///kept/")
    assert output_folder(spark, None).startswith("hdfs:///kept/output-")
    assert output_folder(spark, "named") == "named"
    assert len(events("output_is_temporary")) == 1


def test_checkpoint_with_metric_returns_row_count(spark):
    df, row_count = checkpoint_with_metric(
        spark.range(100).repartition(3).where("id < 40")
    )
    assert row_count == df.count() == 40


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            fails=lambda: 1 / 0,
            slow=lambda: counts.append(spark.range(5).count()),
        )
    assert counts == [5]
