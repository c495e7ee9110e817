"""Tests for the shared folder, scoped Spark configuration and concurrent actions."""

import threading
from unittest import mock

import pytest

from trailhouse.session import (
    run_concurrently,
    get_shared_folder,
    tuned,
    new_work_folder,
)

SETTING = "spark.sql.files.openCostInBytes"


def create_session(master, checkpoint_dir=None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_folders_are_unique_and_under_configured_checkpoint_dir():
    session = create_session("yarn", "hdfs://cluster/shared/")
    first = new_work_folder(session, "job")
    second = new_work_folder(session, "job")
    assert first != second
    assert first.startswith("hdfs://cluster/shared/job-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(create_session("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = create_session("local[2]")
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_tuned_restores_config_after_last_overlapping_context_exits(spark):
    first = tuned(spark, SETTING, 7)
    second = tuned(spark, SETTING, 7)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SETTING) == "7"
    assert spark.conf.get(SETTING, None) is None


def test_tuned_does_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set(SETTING, 9)
    with tuned(session, SETTING, 7):
        assert session.conf.get(SETTING) == "9"
    assert session.conf.get(SETTING) == "9"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    barrier = threading.Barrier(2, timeout=60)
    actions = [lambda: (barrier.wait(), "a")[1], lambda: (barrier.wait(), "b")[1]]
    assert run_concurrently(spark, actions) == ["a", "b"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
