"""Tests for intermediate data storage and temporary Spark session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from quotemill.session import settings_applied
from quotemill.workspace import (
    materialize,
    create_temp_folder,
    get_shared_folder,
    short_lived,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_removes_only_folders_created_in_its_scope(spark):
    before = create_temp_folder(spark, "kept")
    with short_lived():
        inside = create_temp_folder(spark, "removed")
    after = create_temp_folder(spark, "kept")
    assert [Path(folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_cluster_without_checkpoint_dir_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    with pytest.raises(KeyError), settings_applied(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise KeyError
    assert {key: spark.conf.get(key) for key in settings} == original_settings
