"""Where jobs keep their durable outputs and state: the cluster's shared checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a shared, fault-tolerant folder
(HDFS, object storage). Jobs that need a place for stored collections,
stream checkpoints or staged tables put them under it. Only a local-mode
session without the setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a temporary one only for a local session without it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and state")
    root = tempfile.mkdtemp(prefix="dosewise-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``shared_path(spark, "collections", "zone_job")``."""
    return os.path.join(shared_root(spark), "dosewise", *parts)


def source_key(data_dir: str) -> str:
    """A short stable name for a source folder, so outputs of different sources never mix."""
    return hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
