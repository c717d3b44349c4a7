"""Session-level settings the jobs rely on: where durable intermediate data goes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session setting that names a shared folder for the jobs' own outputs
# (scratch keys, saved bucket tables).  Falls back to the checkpoint folder.
WORK_DIR_CONF = "monokey.work.dir"


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs durable intermediate storage and none is configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, from the session.

    Uses the SparkContext checkpoint folder when one is set, else the
    ``spark.checkpoint.dir`` setting (registering it with the context).  The
    jobs never invent a machine-local folder: without a setting they fail.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one job's outputs under the shared work folder."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/monokey-work"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
