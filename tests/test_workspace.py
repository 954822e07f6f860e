"""Tests that intermediate results are written to the shared folder and only library-created data is cleaned up."""

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tabrisk.concurrency import map_concurrently
from tabrisk.workspace import (
    CHECKPOINT_DIR_KEY,
    new_folder_path,
    shared_folder,
    stage_as_parquet,
)


def session_without_setting(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_new_folder_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {Path(new_folder_path(spark, "job")) for _ in range(2)}
    assert len(paths) == 2
    assert {path.parent for path in paths} == {Path(spark.conf.get(CHECKPOINT_DIR_KEY))}


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(session_without_setting("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_setting("local[2]")
    checkpoint_dir = shared_folder(session)
    assert Path(checkpoint_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("configured", [False, True])
def test_exit_cleanup_removes_temp_dir_but_not_configured_dir(tmp_path, configured):
    script = f"""
from tests.test_workspace import Path, session_without_setting, shared_folder
session = session_without_setting("local")
session.conf.get.return_value = {str(tmp_path) if configured else None!r}
Path(shared_folder(session), "result").touch()
"""
    env = {**os.environ, "TMPDIR": str(tmp_path)}
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        env=env,
        check=True,
    )
    assert [path.name for path in tmp_path.iterdir()] == (
        ["result"] if configured else []
    )


def test_staged_table_is_cleaned_up_on_error(spark):
    workspace = Path(shared_folder(spark))
    paths_before = set(workspace.iterdir())
    with pytest.raises(KeyError), stage_as_parquet(spark.range(5)) as staged_df:
        assert (
            staged_df.count() == 5 and len(set(workspace.iterdir()) - paths_before) == 1
        )
        raise KeyError
    assert set(workspace.iterdir()) == paths_before


def test_map_concurrently_preserves_order_and_propagates_job_description(spark):
    def action(num_rows):
        return spark.range(num_rows).count(), spark.sparkContext.getLocalProperty(
            "spark.job.description"
        )

    spark.sparkContext.setJobDescription("nightly")
    try:
        assert map_concurrently(spark, action, [3, 1, 2]) == [
            (3, "nightly"),
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        spark.sparkContext.setJobDescription(None)
