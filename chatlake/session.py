"""Shared-storage locations used by jobs that write tables or cut lineage.

Jobs write their tables and checkpoints under the folder the cluster names in
`spark.checkpoint.dir`, which must be shared storage on a cluster. Only a
local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running chatlake jobs")
    root = tempfile.mkdtemp(prefix="chatlake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a reliable folder; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job `name` under the shared root."""
    return f"{checkpoint_root(spark)}/chatlake/{name}/{uuid.uuid4().hex}"
