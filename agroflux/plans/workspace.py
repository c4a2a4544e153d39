"""Shared folders for tables and checkpoints written by jobs.

On a cluster, jobs write under the shared folder named by the session's
``spark.checkpoint.dir`` (the same folder that cuts lineage). A cluster
session that names none is refused: a machine-local folder would not be
seen by the other executors and would not survive their loss. Only a local
session gets a new local folder, set as its checkpoint folder so later runs
in the session share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_DIR = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (a new local one for a local session)."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_DIR, None) or spark.conf.get(_CHECKPOINT_DIR, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage for this cluster session")
        root = tempfile.mkdtemp(prefix="agroflux-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
