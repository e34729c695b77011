"""Shared work folders, checked broadcasts and bounded configuration reads."""

import pytest

from reviewpulse import storage


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a = storage.work_path(spark, "models", fresh=True)
    b = storage.work_path(spark, "models", fresh=True)
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/")) and a != b


def test_small_side_broadcasts_only_small_tables(spark):
    small = storage.small_side(spark.range(10), max_rows=100)
    big = storage.small_side(spark.range(1000), max_rows=100)
    assert "ResolvedHint" in small._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in big._jdf.queryExecution().analyzed().toString()


def test_configuration_reads_are_bounded(spark):
    assert len(storage.collect_config(spark.range(5), max_rows=5)) == 5
    with pytest.raises(ValueError):
        storage.collect_config(spark.range(6), max_rows=5)
