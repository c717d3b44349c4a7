"""Durable storage for the intermediate tables of iterative jobs.

Iterative jobs (the split tree grows one level per pass) cut their lineage
after every pass.  ``FolderStore`` writes each table as Parquet under a state
folder the caller names, so that an interrupted job can be started again and
resume after its last completed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import uuid

from monokey.session import checkpoint_dir


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when the folder is missing."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def data_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the data files with the given suffix directly inside a folder."""
    return [f"{folder.rstrip('/')}/{n}" for n in list_names(spark, folder) if n.endswith(suffix)]


class FolderStore:
    """Writes each table as Parquet under a state folder; a table counts as
    saved only once its write committed (the committer's ``_SUCCESS`` marker)."""

    resumable = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        if not self.has(name):
            raise KeyError(name)
        return self.spark.read.parquet(self.path(name))


def scratch_store(spark: SparkSession, name: str = "build") -> FolderStore:
    """A fresh ``FolderStore`` under the session's checkpoint folder.

    The default store of the iterative jobs: each pass is one write of a
    Parquet table in the shared folder the cluster names for checkpoints.
    """
    root = checkpoint_dir(spark).rstrip("/")
    return FolderStore(spark, f"{root}/monokey-{name}-{uuid.uuid4().hex[:12]}")
