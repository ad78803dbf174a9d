"""Where jobs keep their working data.

Jobs that write (sync runs, staging, streaming checkpoints) work under the folder the cluster names
in ``spark.checkpoint.dir``: a shared file system every executor can reach. When it is unset and
Spark runs in local mode, a temporary folder is made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode, a new temporary one when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for lakesync's working data")
    root = tempfile.mkdtemp(prefix="lakesync-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the work root (not yet created)."""
    return f"{work_root(spark)}/lakesync/{name}-{uuid.uuid4().hex[:12]}"
