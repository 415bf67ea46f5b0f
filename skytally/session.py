"""Session-level settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; jobs that must cut lineage or keep
    streaming progress write below it, so it has to be on shared storage.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        root = tempfile.mkdtemp(prefix="skytally-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running this job"
        )
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, removed when the application ends.

    All such folders of an application lie in one folder below the checkpoint root.
    """
    root = os.path.join(checkpoint_root(spark), f"skytally-{spark.sparkContext.applicationId}")
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")
