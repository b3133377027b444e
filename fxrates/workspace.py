"""Where jobs keep stores, checkpoints and staging data.

Everything a job writes for itself goes under the shared folder the cluster
names in ``spark.checkpoint.dir``, so executors on any host see it and it
survives the loss of an executor. No machine-local folder is ever used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/fxrates/{name}-{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a path or pattern."""
    fs, hpath = _fs_and_path(spark, path)
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(hpath) or [])


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to its final place in one step."""
    fs, hpath = _fs_and_path(spark, source)
    if not fs.rename(hpath, _fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging data only)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
