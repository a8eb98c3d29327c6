from __future__ import annotations

from types import SimpleNamespace

import pytest

from forcelake import storage
from forcelake.session import sql_settings


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    first_path = storage.new_scratch_path(spark, "a")
    second_path = storage.new_scratch_path(spark, "a")
    shared_dir = (
        spark.conf.get(storage.SCRATCH_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(
        storage.qualify_path(spark, shared_dir)
    )


def test_scratch_path_requires_shared_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.SCRATCH_SETTING):
        storage.new_scratch_path(cluster_session, "a")


def test_settings_are_restored_after_an_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sql_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf
