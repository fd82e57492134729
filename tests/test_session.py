"""The shared work folder: required on a cluster, cleaned on request."""

from __future__ import annotations

import os

import pytest

from stockpulse import session


def test_a_cluster_without_a_shared_folder_is_refused():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.local_root(master)


def test_a_single_machine_may_use_its_own_folder():
    assert os.path.isdir(session.local_root("local[4]"))


def test_work_tables_are_read_back_and_deleted_on_request(spark):
    table, path = session.save_work(spark.range(5), "test-saved")
    assert table.count() == 5
    local = session.local_path(path)
    assert os.path.isdir(local)
    session.drop_work(spark, path)
    assert not os.path.exists(local)


def test_folders_of_others_are_left_alone(spark, tmp_path):
    (tmp_path / "keep").write_text("x")
    session.drop_work(spark, str(tmp_path))
    assert (tmp_path / "keep").exists()
