"""Test checkpoint and default output locations, and that staging preserves existing files."""

from unittest import mock

import pytest

from genoframe.sources.folders import Folder, get_shared_folder


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session(None))


def test_staging_cleanup_preserves_existing_files(spark, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(FileExistsError), Folder(
        spark, str(tmp_path)
    ).staging() as staging:
        staging.create_marker("new")
        staging.move_to(Folder(spark, f"{tmp_path}/earlier"))
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]
