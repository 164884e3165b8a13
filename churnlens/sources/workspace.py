"""The shared folder where jobs cut lineage and keep restart state.

This is the folder named by ``spark.checkpoint.dir``; it must be on storage every
executor can reach. Only a local session, whose tasks all run in one process, may
leave it unset and gets a new temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Scratch folders that this process has named.
_MADE: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] == "local":
        configured = tempfile.mkdtemp(prefix="churnlens-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job's intermediate output."""
    path = os.path.join(checkpoint_root(spark), "churnlens", f"{name}-{uuid.uuid4().hex[:12]}")
    _MADE.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` has named in this process; any other path is refused."""
    if path not in _MADE:
        raise ValueError(f"{path} is not a scratch folder of this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _MADE.remove(path)
