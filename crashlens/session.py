"""Where jobs keep durable intermediate tables and streaming checkpoints.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private scratch folder,
so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session with neither gets a fresh scratch folder; on a cluster
    the setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; crash jobs need a shared folder "
                "for durable intermediate tables and streaming checkpoints"
            )
        root = tempfile.mkdtemp(prefix="crashlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/crashlens/{job}/{uuid.uuid4().hex}"
