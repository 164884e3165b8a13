"""Scratch folders are removed, and nothing else."""

import os

import pytest

from churnlens.sources.workspace import remove_scratch, scratch_path


def test_only_own_scratch_folders_are_removed(spark, scratch):
    path = scratch_path(spark, "test")
    spark.range(3).write.parquet(path)
    remove_scratch(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))
    for other in (path, scratch, os.path.dirname(path)):
        with pytest.raises(ValueError):
            remove_scratch(spark, other)
    assert os.path.exists(scratch)
