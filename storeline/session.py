"""Where jobs keep the tables they write: the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a cluster the setting is required.  A local-mode session without one
    (a single machine, as in tests) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root and spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return root.rstrip("/")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared checkpoint folder."""
    checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/storeline/{name}-{uuid.uuid4().hex[:12]}"
