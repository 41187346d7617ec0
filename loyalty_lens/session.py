"""Where jobs keep the tables they write.

Jobs that must write (reports, exports, merged tables, stream checkpoints)
place their folders under the session's checkpoint directory, which on a
cluster is a shared, fault-tolerant file system. The library never invents
a machine-local folder: if the session names no checkpoint directory, the
caller must set one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or SparkContext.setCheckpointDir) to a shared folder before running jobs that write"
        )
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint directory."""
    return os.path.join(checkpoint_root(spark), "loyalty_lens", f"{name}-{uuid.uuid4().hex}")
