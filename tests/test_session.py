"""Where jobs write when no shared folder is configured."""

from types import SimpleNamespace

import pytest

from ledgerlens.session import shared_dir, work_dir


def session(master, folder=None):
    """A session whose cluster names ``folder``, or none."""
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: folder),
                           sparkContext=SimpleNamespace(master=master, applicationId=f"{master} application"))


def test_local_sessions_write_to_one_folder_of_their_own():
    assert shared_dir(session("local[2]")) == shared_dir(session("local[2]")) != shared_dir(session("local[4]"))
    assert work_dir(session("local[2]"), "job").startswith(shared_dir(session("local[2]")))


def test_clusters_must_name_a_shared_folder():
    assert shared_dir(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session("yarn"))
