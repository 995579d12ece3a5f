"""Where jobs keep the files they write: models, staging tables, stream checkpoints.

All of it goes under the shared folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Only a local-mode session without that setting gets
a fresh folder of its own, for trying jobs on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, set up once for local-mode sessions without one."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def new_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unused path under the shared folder, e.g. for one model or one load."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Iterative MLlib fits cut their lineage with RDD checkpoints; point them at the
    shared folder when the context has no checkpoint folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")
